"""Reports over one small election, made up for these tests, with results worked out by hand."""

from __future__ import annotations

import pytest

from campaign_lake.plans import core, dimension
from campaign_lake.sources.workspace import new_run_folder

TABLES = {
    # The two EVAs are namesakes; ANA also ran in 2018.
    "candidatos": ("ANO_ELEICAO SQ_CANDIDATO NM_CANDIDATO NR_CPF_CANDIDATO SG_UF SG_PARTIDO DS_CARGO DS_COR_RACA DS_GENERO", [
        ("2022", "1", "ANA", "00000000001", "SP", "PA", "SENADOR", "PARDA", "FEMININO"),
        ("2022", "2", "RUI", "00000000002", "SP", "PA", "SENADOR", "BRANCA", "MASCULINO"),
        ("2022", "3", "EVA", "00000000003", "RJ", "PB", "GOVERNADOR", "PRETA", "FEMININO"),
        ("2022", "4", "EVA", "00000000004", "RJ", "PB", "GOVERNADOR", "BRANCA", "FEMININO"),
        ("2018", "81", "ANA", "00000000001", "SP", "PA", "SENADOR", "PARDA", "FEMININO")]),
    "bens_candidato": ("ANO_ELEICAO SQ_CANDIDATO VR_BEM_CANDIDATO", [
        ("2018", "81", "10,00"), ("2022", "1", "12,50"), ("2022", "1", "2,50"), ("2022", "1", "#NULO")]),
    # Candidate 9 is in no register.
    "prestacao_contas": ("ANO_ELEICAO SQ_CANDIDATO NR_CPF_CNPJ_FORNECEDOR DS_ORIGEM_DESPESA VR_DESPESA_CONTRATADA", [
        ("2022", "1", "S1", "Print", "100,00"), ("2022", "1", "S1", "Print", "50,00"), ("2022", "1", "S2", "Radio", "30,00"),
        ("2022", "2", "S1", "Print", "20,00"), ("2022", "2", "#NULO", "Print", "5,00"), ("2022", "3", "S2", "Radio", "200,00"),
        ("2022", "3", "S3", "Print", "#NULO"), ("2022", "9", "S3", "Radio", "7,00")]),
    "votacao_nominal": ("ANO_ELEICAO NR_TURNO SG_UF DS_CARGO SQ_CANDIDATO QT_VOTOS_NOMINAIS QT_VOTOS_NOMINAIS_VALIDOS", [
        ("2022", "1", "SP", "SENADOR", "1", "60", "60"), ("2022", "1", "SP", "SENADOR", "1", "40", "40"),
        ("2022", "1", "SP", "SENADOR", "2", "50", "50"), ("2022", "1", "RJ", "GOVERNADOR", "3", "7", "7"),
        ("2022", "2", "SP", "SENADOR", "1", "500", "500")]),
    "receitas": ("ANO_ELEICAO NM_CANDIDATO SG_PARTIDO NR_CPF_CNPJ_DOADOR NM_DOADOR DS_FONTE_RECEITA DS_ORIGEM_RECEITA VR_RECEITA", [
        ("2022", "ANA", "PA", "D1", "X", "FUNDO ESPECIAL", "Recursos de partido político", "100,00"),
        ("2022", "ANA", "PA", "D2", "Y", "OUTROS RECURSOS", "Recursos próprios", "50,00"),
        ("2022", "RUI", "PA", "D1", "X", "FUNDO PARTIDARIO", "Recursos de partido político", "25,00"),
        ("2022", "EVA", "PB", "D1", "X", "OUTROS RECURSOS", "Recursos de pessoas físicas", "10,00")]),
}


@pytest.fixture(scope="module")
def election(spark):
    root = new_run_folder(spark, "test-election")
    for name, (columns, rows) in TABLES.items():
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split())).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _value(v):
    return round(v, 9) if isinstance(v, float) else v if v is None or isinstance(v, (int, str)) else str(v)


def test_change_of_assets(spark, election):
    got = [tuple(map(_value, r)) for r in dimension.asset_change_between_elections(spark, election).collect()]
    assert got == [("00000000001", "81", "1", "10.00", "15.00", "5.00")]


def test_cheapest_votes(spark, election):
    got = [(r["rank"], r["sq_candidato"], str(r["custo_por_voto_reais"])) for r in core.cheapest_votes_top10(spark, election).collect()]
    costs = {key: cost for _, key, cost in got}
    assert (costs["1"], costs["2"], costs["3"]) == ("1.80", "0.50", "28.57")
    assert [key for _, key, _ in got if key != "4"] == ["2", "1", "3"]
