"""Names, tokens and thresholds of the electoral exports.

All operators take these as arguments; the values below are the defaults that
describe the electoral-finance exports.
"""

from __future__ import annotations

# Text tokens the exports use for "no value"; matched exactly and case-sensitively.
NULL_TOKENS = ("#NULO", "#NULO#", "#NE")

# Parsed money values that the exports use for "no value".
NULL_AMOUNTS = (-1.0, -3.0)

# Column-name prefixes that pick the type and the aggregate of a column.
MONEY_PREFIX = "vr_"
COUNT_PREFIX = "qt_"

# Identifying columns, in order of preference, checked by the load gate.
KEY_COLUMNS = ("sq_candidato", "nm_candidato")
KEY = "sq_candidato"
NAME = "nm_candidato"
YEAR = "ano_eleicao"

# Largest share of NULL keys a load may have and still be written.
MAX_KEY_NULL_SHARE = 0.05

# Day-first date format of the exports.
DATE_FORMAT = "dd/MM/yyyy"
DATE_COLUMNS = ("dt_receita",)
TRIM_COLUMNS = ("nm_candidato",)

# Columns of the candidate dimension (spine) of the wide table.
SPINE_COLUMNS = (
    "sq_candidato",
    "nm_candidato",
    "sg_uf",
    "sg_partido",
    "ds_cargo",
    "ds_cor_raca",
    "ds_genero",
)

# Partition columns of the wide table below its year folder.
GOLD_PARTITIONS = ("sg_uf", "ds_cargo")
GOLD_TABLE = "campaign_analytics"
COST_PER_VOTE = "custo_por_voto_reais"

# Export domains.
CANDIDATES = "candidatos"
ASSETS = "bens_candidato"
EXPENSES = "prestacao_contas"
VOTES = "votacao_nominal"
RECEIPTS = "receitas"
EXPORT_DOMAINS = (CANDIDATES, ASSETS, VOTES, EXPENSES, RECEIPTS)

# Fact domains of the wide table, in join order, with the prefix of their metrics.
FACTS = ((ASSETS, MONEY_PREFIX), (EXPENSES, MONEY_PREFIX), (VOTES, COUNT_PREFIX))

# Round column of the vote export; only round 1 counts towards the wide table.
ROUND = "nr_turno"

# Member selection in downloaded archives: the national CSV file.
MEMBER_SUFFIX = ".CSV"
MEMBER_CONTAINS = "BRASIL"
MEMBER_EXTRA = {EXPENSES: "DESPESAS_CONTRATADAS"}

# Largest magnitudes the wide table's decimal columns hold.
MONEY_LIMIT = 10**13
RATIO_LIMIT = 10**8
