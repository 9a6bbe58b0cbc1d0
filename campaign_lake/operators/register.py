"""The candidate register kept at each candidate's latest export.

Exports are re-issued over time; a later export may correct a candidate's
party or outcome.  The register keeps, per (year, candidate), the record of
the latest export stamp.  Merging is an aggregation over the union of the
stored register and the new rows, so applying an export twice, or an older
export after a newer one, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_lake import spec
from campaign_lake.functions import export_time

REGISTER_COLUMNS = ("ano_eleicao", "sq_candidato", "nm_candidato", "sg_uf", "sg_partido",
                    "ds_cargo", "ds_sit_tot_turno", "exported_at")
# Tie-break among rows of the same export stamp, compared as text, NULL first.
TIE_BREAK = ("nm_candidato", "sg_partido", "ds_sit_tot_turno", "sg_uf", "ds_cargo")
_OLDEST = 2**63 - 1


def register_rows(silver: DataFrame) -> DataFrame:
    """Silver register rows with their export stamp, NULL keys left out."""
    return silver.filter(F.col(spec.KEY).isNotNull()).select(
        *[F.col(c) for c in REGISTER_COLUMNS[:-1]],
        export_time(F.col("dt_geracao"), F.col("hh_geracao")).alias("exported_at"))


def latest_records(rows: DataFrame, key: Sequence[str] = (spec.YEAR, spec.KEY),
                   tie_break: Sequence[str] = TIE_BREAK) -> DataFrame:
    """One row per key: the latest `exported_at`, ties broken by `tie_break`.

    An unreadable stamp counts as the oldest.  Implemented as a min over a
    struct whose first field is the negated stamp, which aggregates
    partially on the map side.
    """
    neg = F.coalesce(-F.unix_micros(F.col("exported_at")), F.lit(_OLDEST))
    best = F.min(F.struct(neg.alias("_t"), *[F.col(c) for c in tie_break],
                          F.col("exported_at")))
    out = rows.groupBy(*key).agg(best.alias("_b"))
    return out.select(*key, *[F.col("_b")[c].alias(c) for c in tie_break],
                      F.col("_b")["exported_at"].alias("exported_at")).select(*REGISTER_COLUMNS)


def merge_register(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The register after applying `updates` (register-shaped rows) to `current`."""
    rows = updates.select(*REGISTER_COLUMNS)
    if current is not None:
        rows = current.select(*REGISTER_COLUMNS).unionByName(rows)
    return latest_records(rows)
