"""Latest-period selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_rows(
    facts: DataFrame, entity: str = "symbol", year: str = "fiscal_year_int", within: tuple[str, ...] = ()
) -> DataFrame:
    """Rows whose year equals the greatest year of their entity; ties are all kept.

    ``within`` names columns, such as a snapshot date, whose values are treated separately.

    Planned as a partial aggregate of the greatest year per entity and a semi-join on
    (entity, year), so no entity's rows have to be gathered in one place and a very large
    entity does not make one task the bottleneck.
    """
    latest_keys = facts.groupBy(*within, entity).agg(F.max(year).alias(year))
    return facts.join(latest_keys, [*within, entity, year], "left_semi")
