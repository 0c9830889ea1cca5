"""Release externally trained models from user-supplied files."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql.functions import coalesce, lit

from scoreloom.errors import ModelError, TooLargeError
from scoreloom.features import Features
from scoreloom.models import Deployment
from scoreloom.operators.frames import local_frame
from scoreloom.plans.gating import gate_candidates
from scoreloom.settings import ModelSettings
from scoreloom.sources.baselines import json_checksum
from scoreloom.sources.model_files import import_model
from scoreloom.sources.runs import JobResult, Run
from scoreloom.sources.stores import Stores


def release_models(
    run: Run,
    stores: Stores,
    models: Sequence[ModelSettings],
    source_folders: Mapping[str, str],
    features: Features,
    test_folder: str,
) -> JobResult:
    """Register a new version of each model from its source folder and gate it on its eval_metrics.

    The registered version is a copy in the run folder, so later changes to the user's files do not affect it.
    Returns the `gate_candidates` result plus a row with status 'no_model' for each folder without a usable model.
    Such a folder is reported as an error and does not block the other models.
    """
    candidates, errors = [], []
    for model in models:
        name = model.model_name
        step = f"model_{json_checksum(model.model_name)}"
        try:
            model_folder = run.files(
                step, partial(import_model, run.spark, source_folders[name], features)
            )
        except (ModelError, TooLargeError) as error:
            errors.append(f"{name}: no usable model, as {error}")
        else:
            candidates.append(
                Deployment(
                    model,
                    stores.registry.register(
                        name, model_folder, features, run.change(step)
                    ),
                )
            )
    result = gate_candidates(
        run,
        stores,
        candidates,
        features,
        test_folder,
        only_eval_metrics=True,
        errors=errors,
    )
    all_models_df = local_frame(
        run.spark, [(model.model_name,) for model in models], "model_name string"
    )
    defaults = {
        "status": coalesce("status", lit("no_model")),
        "deploy": coalesce("deploy", lit(False)),
    }
    return replace(
        result,
        rows=all_models_df.join(result.rows, "model_name", "left").withColumns(
            defaults
        ),
    )
