"""Save and load fitted Spark ML pipelines in the warehouse, alongside their output tables."""

from datetime import date

from pyspark.ml import PipelineModel

from comptoir.sources.warehouse import Warehouse

# Default forecast start date, which holds out 2023 for evaluation.
FORECAST_START = date(2023, 1, 1)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> dict[str, str]:
    """Save a model to a new folder. Publish the result as ``notes`` to make it current."""
    folder = warehouse.new_folder(name)
    model.save(f"{warehouse.root}/{folder}")
    return {name: folder}


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    return PipelineModel.load(f"{warehouse.root}/{warehouse.notes[name]}")
