"""Save and load fitted models by name."""

from demand_signals.modelling.linear import LinearModel
from demand_signals.modelling.trees import TreeModel
from demand_signals.sources.warehouse import Warehouse

SalesModel = LinearModel | TreeModel


def save_model(warehouse: Warehouse, name: str, model: SalesModel) -> None:
    warehouse.publish(f"models/{name}", model.save)


def load_model(warehouse: Warehouse, name: str) -> SalesModel:
    """Load the current version of a saved model, including its feature transformations."""
    folder = warehouse.folder(f"models/{name}")
    return (LinearModel if (folder / "linear.json").exists() else TreeModel).load(
        folder
    )
