import sys

from scoreloom.cli import main

sys.exit(main())
