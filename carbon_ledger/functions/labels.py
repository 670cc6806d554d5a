"""Display labels for regions and intensity bands."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, substring_index, when

REGION_SUFFIX = ".hosting.example"


def short_region(name: Column, suffix: str = REGION_SUFFIX) -> Column:
    """Strip `suffix` from a region's hostname, or return the part before the first dot if the suffix is absent."""
    without_suffix = left(name, length(name) - len(suffix))
    return when(name.endswith(suffix), without_suffix).otherwise(
        substring_index(name, ".", 1)
    )


def intensity_band(index: Column) -> Column:
    """Classify an intensity index as 'high' (above 1.5), 'elevated' (1.0 to 1.5) or 'low' (below 1.0)."""
    return (
        when(index > 1.5, "high")
        .when(index >= 1.0, "elevated")
        .when(index < 1.0, "low")
    )
