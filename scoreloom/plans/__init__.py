"""End-to-end batch jobs. Each uses a `Run` directory and can be safely restarted after any failure."""
