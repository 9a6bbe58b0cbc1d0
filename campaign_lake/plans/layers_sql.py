"""The silver and gold layers restated in plain SQL (DuckDB dialect).

These common table expressions rebuild, over the raw export tables, the rows
the Spark jobs compute: `s_<domain>` are the gated silver rows and `gold`
is the wide table of every year.  Query modules prepend `LAYERS_SQL` to
their own reference SQL, which tests run in DuckDB and compare with the
Spark result.
"""

# "No value" tokens, a plain decimal number, a whole number and a strict
# day-first date, as used by the cleaning rules.
_TOKENS = "('#NULO', '#NULO#', '#NE')"
_NUMBER = r"'^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$'"
_INTEGER = r"'^ *[+-]?[0-9]+ *$'"
_DMY = r"'^[0-9]{2}/[0-9]{2}/[0-9]{4}$'"


def _tok(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {alias or c.lower()}"


def _money(c: str) -> str:
    t = f"replace({c}, ',', '.')"
    return (f"CASE WHEN regexp_full_match({t}, {_NUMBER}) AND {c} NOT IN {_TOKENS} "
            f"AND NOT isinf(TRY_CAST(trim({t}) AS DOUBLE)) "
            f"AND TRY_CAST(trim({t}) AS DOUBLE) NOT IN (-1, -3) "
            f"THEN TRY_CAST(trim({t}) AS DOUBLE) END AS {c.lower()}")


def _name(c: str) -> str:
    return f"trim(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END, ' ') AS {c.lower()}"


def _date(c: str) -> str:
    return (f"CASE WHEN {c} NOT IN {_TOKENS} AND regexp_full_match({c}, {_DMY}) "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END AS {c.lower()}")


def _gate(table: str, key: str) -> str:
    return (f"WHERE ano_eleicao IN (SELECT ano_eleicao FROM {table} GROUP BY ano_eleicao "
            f"HAVING count(*) > 0 AND count(*) FILTER (WHERE {key} IS NULL) / count(*) <= 0.05)")


def _silver(name: str, table: str, cols: list[str], key: str) -> str:
    return (f"c_{name} AS (SELECT {', '.join(cols)} FROM {table}),\n"
            f"s_{name} AS (SELECT * FROM c_{name} {_gate('c_' + name, key)})")


_CANDIDATOS = [_tok(c) for c in ("DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO", "SQ_CANDIDATO")] + \
    [_name("NM_CANDIDATO")] + [_tok(c) for c in (
        "NM_URNA_CANDIDATO", "NR_CPF_CANDIDATO", "SG_UF", "SG_PARTIDO", "DS_CARGO",
        "DS_COR_RACA", "DS_GENERO", "DS_SIT_TOT_TURNO")]
_BENS = [_tok(c) for c in ("DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO", "SQ_CANDIDATO",
                            "NR_ORDEM_BEM_CANDIDATO", "DS_TIPO_BEM_CANDIDATO",
                            "DS_BEM_CANDIDATO")] + [_money("VR_BEM_CANDIDATO")]
_CONTAS = [_tok(c) for c in ("DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO", "SQ_PRESTADOR_CONTAS",
                              "SQ_CANDIDATO", "NR_CPF_CNPJ_FORNECEDOR", "NM_FORNECEDOR",
                              "DS_ORIGEM_DESPESA", "DS_DESPESA", "DT_DESPESA")] + \
    [_money("VR_DESPESA_CONTRATADA")]
_VOTOS = [_tok(c) for c in ("DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO", "NR_TURNO", "SG_UF",
                             "CD_MUNICIPIO", "NM_MUNICIPIO", "NR_ZONA", "DS_CARGO",
                             "SQ_CANDIDATO")] + [_name("NM_CANDIDATO")] + \
    [_tok(c) for c in ("QT_VOTOS_NOMINAIS", "QT_VOTOS_NOMINAIS_VALIDOS")]
_RECEITAS = [_tok(c) for c in ("DT_GERACAO", "HH_GERACAO", "ANO_ELEICAO")] + \
    [_name("NM_CANDIDATO")] + [_tok(c) for c in (
        "SG_PARTIDO", "NR_CPF_CNPJ_DOADOR", "NM_DOADOR", "DS_FONTE_RECEITA",
        "DS_ORIGEM_RECEITA")] + [_date("DT_RECEITA"), _money("VR_RECEITA")]

# Exact decimal reading of count text, and whole-number reading of the round.
EXACT_COUNT = f"CASE WHEN regexp_full_match({{c}}, {_NUMBER}) THEN TRY_CAST(trim({{c}}) AS DECIMAL(38,10)) END"
ROUND_INT = f"CASE WHEN regexp_full_match({{c}}, {_INTEGER}) THEN TRY_CAST(trim({{c}}) AS INTEGER) END"

SILVER_SQL = ",\n".join([
    _silver("candidatos", "candidatos", _CANDIDATOS, "sq_candidato"),
    _silver("bens_candidato", "bens_candidato", _BENS, "sq_candidato"),
    _silver("prestacao_contas", "prestacao_contas", _CONTAS, "sq_candidato"),
    _silver("votacao_nominal", "votacao_nominal", _VOTOS, "sq_candidato"),
    _silver("receitas", "receitas", _RECEITAS, "nm_candidato"),
])

# Half-up rounding of integer cents over a vote count, as a decimal(10,2) ratio.
_RATIO = """CASE WHEN v <> 0 AND e_c IS NOT NULL AND abs(q) < 10000000000
      THEN CAST(q * 0.01 AS DECIMAL(10,2)) END"""

GOLD_SQL = f"""
spine AS (
  SELECT ano_eleicao, sq_candidato, nm_candidato, sg_uf, sg_partido, ds_cargo, ds_cor_raca, ds_genero
  FROM (SELECT *, row_number() OVER (PARTITION BY ano_eleicao, sq_candidato ORDER BY
          nm_candidato NULLS FIRST, sg_uf NULLS FIRST, sg_partido NULLS FIRST,
          ds_cargo NULLS FIRST, ds_cor_raca NULLS FIRST, ds_genero NULLS FIRST) AS rn
        FROM s_candidatos) WHERE rn = 1),
f_bens AS (
  SELECT ano_eleicao, sq_candidato, sum(CAST(vr_bem_candidato AS DECIMAL(38,10))) AS t,
         count(vr_bem_candidato) AS n
  FROM s_bens_candidato GROUP BY ALL),
f_contas AS (
  SELECT ano_eleicao, sq_candidato, sum(CAST(vr_despesa_contratada AS DECIMAL(38,10))) AS t,
         count(vr_despesa_contratada) AS n
  FROM s_prestacao_contas GROUP BY ALL),
f_votos AS (
  SELECT ano_eleicao, sq_candidato,
         sum({EXACT_COUNT.format(c='qt_votos_nominais')}) AS v1,
         sum({EXACT_COUNT.format(c='qt_votos_nominais_validos')}) AS v2
  FROM s_votacao_nominal WHERE {ROUND_INT.format(c='nr_turno')} = 1 GROUP BY ALL),
wide AS (
  SELECT CAST(s.ano_eleicao AS INTEGER) AS ano, s.*,
    CASE WHEN coalesce(b.n, 0) = 0 THEN CAST(0 AS DECIMAL(15,2))
         WHEN abs(round(b.t, 2)) < 10000000000000 THEN CAST(round(b.t, 2) AS DECIMAL(15,2)) END
      AS total_vr_bem_candidato,
    CASE WHEN coalesce(c.n, 0) = 0 THEN CAST(0 AS DECIMAL(15,2))
         WHEN abs(round(c.t, 2)) < 10000000000000 THEN CAST(round(c.t, 2) AS DECIMAL(15,2)) END
      AS total_vr_despesa_contratada,
    coalesce(CAST(trunc(v.v1) AS BIGINT), 0) AS total_qt_votos_nominais,
    coalesce(CAST(trunc(v.v2) AS BIGINT), 0) AS total_qt_votos_nominais_validos
  FROM spine s
  LEFT JOIN f_bens b ON b.ano_eleicao = s.ano_eleicao AND b.sq_candidato = s.sq_candidato
  LEFT JOIN f_contas c ON c.ano_eleicao = s.ano_eleicao AND c.sq_candidato = s.sq_candidato
  LEFT JOIN f_votos v ON v.ano_eleicao = s.ano_eleicao AND v.sq_candidato = s.sq_candidato),
ratio AS (
  SELECT *, CAST(total_vr_despesa_contratada * 100 AS BIGINT) AS e_c,
         total_qt_votos_nominais AS v FROM wide),
gold AS (
  SELECT ano, sq_candidato, nm_candidato, sg_uf, sg_partido, ds_cargo, ds_cor_raca, ds_genero,
         total_vr_bem_candidato, total_vr_despesa_contratada, total_qt_votos_nominais,
         total_qt_votos_nominais_validos,
         {_RATIO} AS custo_por_voto_reais
  FROM (SELECT *, sign(e_c) * sign(v) * ((2 * abs(e_c) + abs(v)) // nullif(2 * abs(v), 0)) AS q
        FROM ratio))
"""

# The candidate register at each candidate's latest export stamp.
REGISTER_SQL = """
reg AS (
  SELECT ano_eleicao, sq_candidato, nm_candidato, sg_uf, sg_partido, ds_cargo, ds_sit_tot_turno,
         exported_at
  FROM (SELECT *, try_strptime(dt_geracao || ' ' || hh_geracao, '%d/%m/%Y %H:%M:%S') AS exported_at,
               row_number() OVER (PARTITION BY ano_eleicao, sq_candidato ORDER BY
                 try_strptime(dt_geracao || ' ' || hh_geracao, '%d/%m/%Y %H:%M:%S') DESC NULLS LAST,
                 nm_candidato NULLS FIRST, sg_partido NULLS FIRST, ds_sit_tot_turno NULLS FIRST,
                 sg_uf NULLS FIRST, ds_cargo NULLS FIRST) AS rn
        FROM s_candidatos WHERE sq_candidato IS NOT NULL) WHERE rn = 1)
"""

LAYERS_SQL = "WITH\n" + SILVER_SQL + ",\n" + GOLD_SQL + ",\n" + REGISTER_SQL


def half_up_ratio(num: str, den: str, digits: int = 20) -> str:
    """SQL for num / den rounded half-up to cents, as DECIMAL(digits,2).

    `num` is a decimal amount with at most 2 places and `den` an integer;
    the division is done on integer cents so no floating point is involved.
    NULL when `den` is 0 or either side is NULL.
    """
    cents = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({cents}) * sign({d}) * ((2 * abs({cents}) + abs({d})) // (2 * abs({d}))))"
    return f"CASE WHEN ({den}) <> 0 THEN CAST({q} * 0.01 AS DECIMAL({digits},2)) END"


def exact_money(total: str, digits: int = 25) -> str:
    """SQL rounding an exact decimal total half-up to cents as DECIMAL(digits,2)."""
    return f"CAST(round({total}, 2) AS DECIMAL({digits},2))"
