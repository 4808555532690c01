"""Connected components of company ids linked by shared printed spellings.

Every id is linked to the smallest id with the same spelling, which joins the
same ids as all pairs would. The components of those links are found in a number
of rounds that grows with the logarithm of the longest chain of spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.operators.graph import connected_components


def spelling_components(candidates: DataFrame) -> DataFrame:
    """``(company_id, component_id)`` for every non-NULL id of ``(company_id, organization)`` pairs.

    component_id is the smallest id of the component (by code point); an id
    sharing no spelling is its own component.
    """
    known = candidates.where(F.col("company_id").isNotNull()).select("company_id", "organization").distinct()
    least = known.where(F.col("organization").isNotNull()).groupBy("organization").agg(F.min("company_id").alias("least"))
    links = known.join(least, "organization", "left").select("company_id", F.coalesce("least", "company_id").alias("least"))
    return connected_components(links).select(F.col("id").alias("company_id"), F.col("component").alias("component_id"))
