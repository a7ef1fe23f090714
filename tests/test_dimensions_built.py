import datetime as dt
import os

from zonemart.plans.crm import dims, facts
from zonemart.sources.versions import read_table

RUN_TS = dt.datetime(2025, 1, 1, 3)


def test_lead_dimension_shape_and_rules(spark):
    # Lead versions made up for the test.
    log = spark.createDataFrame([
        ("L1", "Lead 1", "2024-01-01T00:00:00.000+0000", "f1", None, "11 9999", "12.7", "1,5", "true", "TRUE"),
        ("L1", "Lead 1b", "2024-02-01T00:00:00.000+0000", "f2", "11 1234", None, "3", "2.5", "false", None),
    ], "id string, name string, lastmodifieddate string, source_file string, phone string, mobilephone string, "
       "numberofemployees string, volume_mwm__c string, isconverted string, qualificado__c string")
    got = dims.lead_dimension(log, RUN_TS).collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert len(r) == 47
    assert (r["lead_nome"], r["contato_fone"], r["contato_celular"]) == ("Lead 1b", "11 1234", "11 1234")
    assert (r["empresa_pessoas"], r["uso_mwm"], r["lead_convertido"], r["lead_qualificado"]) == (3, 2.5, "NAO", "N/A")
    assert r["empresa_site"] == "N/A" and r["datahoraProcessamento"] == dt.datetime(2025, 1, 1)


def test_energy_amount_dimension(spark):
    log = spark.createDataFrame([("M1", "Montante", "2024-01-01", "f1", "2025", None, "Q1", "1.25", "abc", "false")],
                                "id string, name string, lastmodifieddate string, source_file string, ano__c string, "
                                "meses__c string, cotacao__c string, montante_mwm__c string, preco__c string, "
                                "isdeleted string")
    r = dims.energy_amount_dimension(log, RUN_TS).first().asDict()
    assert (r["entrega_ano"], r["entrega_meses"], r["oferta_cotacao"]) == ("2025", "N/A", "Q1")
    assert (r["energia_mwm"], r["energia_preco"], r["registro_excluido"]) == (1.25, None, "NAO")


def test_ods_refresh_skips_entities_without_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "lake")
    rows = [("C1", "2024-01-01", "f1", "open"), ("C1", "2024-02-01", "f2", "closed"), ("C2", None, "f1", "new")]
    spark.createDataFrame(rows, "id string, lastmodifieddate string, source_file string, status string") \
        .write.parquet(os.path.join(root, "crm_case.parquet"))
    written = facts.refresh_ods(spark, root, os.path.join(tmp_dir, "ods"), entities=("case", "migration"),
                                run_ts=RUN_TS)
    assert written == {"case": 2}
    got = {r["id"]: r["status"] for r in read_table(spark, os.path.join(tmp_dir, "ods", "ods_case")).collect()}
    assert got == {"C1": "closed", "C2": "new"}


def test_portfolio_ids_come_from_the_lookup_side(spark):
    # Portfolio versions and lookups made up for the test.
    log = spark.createDataFrame([
        ("P1", "Carteira A", None, "false", "2024-01-01", "R1", "U1", "D9"),
        ("P1", "Carteira A2", "2024-02-02", "true", "2024-02-01", "R1", "U1", "D9"),
        ("P2", "Carteira B", "2024-03-03", "false", "2024-03-01", "R9", None, "D1"),
    ], "id string, name string, lastactivitydate string, isdeleted string, lastmodifieddate string, "
       "regional__c string, representante_de_venda__c string, distribuidora__c string")
    regions = spark.createDataFrame([("R1", "Norte")], "idRegional string, nomeRegional string")
    users = spark.createDataFrame([("U1", "Ana")], "idUsuario string, nomeCompleto string")
    distributors = spark.createDataFrame([("D1", "Dist 1")], "idDistribuidora string, nomeDistribuidora string")
    got = {r["idCarteira"]: r.asDict() for r in
           dims.portfolio_dimension(log, regions, users, distributors, RUN_TS).collect()}
    assert got["P1"]["nomeCarteira"] == "Carteira A2" and got["P1"]["foiDeletado"] == "SIM"
    assert (got["P1"]["idRegional"], got["P1"]["regional"]) == ("R1", "Norte")
    assert (got["P1"]["idDistribuidora"], got["P1"]["distribuidora"]) == ("N/A", "N/A")
    assert (got["P2"]["idRegional"], got["P2"]["idrepresentanteDeVenda"]) == ("N/A", "N/A")
    assert (got["P2"]["idDistribuidora"], got["P2"]["distribuidora"]) == ("D1", "Dist 1")
    assert list(got["P1"]) == ["idCarteira", "nomeCarteira", "idrepresentanteDeVenda", "representanteDeVenda",
                               "idRegional", "regional", "idDistribuidora", "distribuidora", "ultimaAtividade",
                               "foiDeletado", "dataUltimaModificacao", "datahoraProcessamento"]
