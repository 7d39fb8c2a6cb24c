"""Forklift telemetry analytics on Spark.

Processes raw logger files into cleaned samples, a debounced carrying flag, sensor-health and safety
reports, and a carrying classifier. ``operators`` contains the DataFrame transformations,
``plans`` the batch jobs built from them, and ``streaming`` their incremental counterparts.
"""

from mastline.errors import InputError
from mastline.settings import (
    CarryingRule,
    HeightCleaning,
    LoadLimits,
    SafetyPolicy,
    Training,
)

__all__ = [
    "CarryingRule",
    "HeightCleaning",
    "InputError",
    "LoadLimits",
    "SafetyPolicy",
    "Training",
]
