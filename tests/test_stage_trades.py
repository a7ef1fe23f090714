"""Stage stays and the monthly trading position on rows written by hand."""

import datetime as dt

from zonemart.plans.crm.quality import stage_stays
from zonemart.plans.trades.reports import monthly_position


def test_stays_of_a_record(spark):
    log = [("a", "2024-01-01T10", "new", "f1"), ("a", "2024-01-05T10", "new", "f1"), ("a", "2024-01-09T10", None, "f1"),
           ("a", "2024-02-01T10", "lost", "f1"), ("a", "2024-02-01T10", "new", "f2"), ("a", "soon", "won", "f2"),
           ("b", None, "new", "f1"), ("c", "2024-01-01", None, "f1")]
    rows = spark.createDataFrame(log * 2, "id string, lastmodifieddate string, stagename string, source_file string")
    assert sorted(map(tuple, stage_stays(rows).collect())) == [
        ("a", 1, "new", "2024-01-01T10", "2024-01-09T10", 8), ("a", 2, None, "2024-01-09T10", "2024-02-01T10", 23),
        ("a", 3, "new", "2024-02-01T10", "soon", None), ("a", 4, "won", "soon", None, None),
        ("c", 1, None, "2024-01-01", None, None)]


def test_position_counts_the_latest_report_of_each_delivery(spark):
    may = dt.datetime(2024, 5, 1)
    deals = [("d1", may, "SE", "Compra", 10.0, 100.0, "r1"), ("d1", may, "SE", "Compra", 20.0, 100.0, "r2"),
             ("d2", may, "SE", "Compra", 20.0, 200.0, "r1"), ("d3", may, "SE", "Compra", 5.0, None, "r1"),
             ("d4", may, "SE", "Venda", None, 90.0, "r1"), ("d5", None, None, "venda", 7.0, 1.0, "r1")]
    rows = spark.createDataFrame(deals * 2, "negocio string, data_do_fornecimento timestamp_ntz, submercado string, "
                                 "tipo_de_operacao string, volume_ajustado_mwh double, preco_ajustado double, source_file string")
    got = {r.mes: tuple(r)[1:] for r in monthly_position(rows).collect()}
    assert got == {"2024-05": ("SE", 45.0, 0.0, 45.0, 150.0, None, 4), None: (None, 0.0, 0.0, 0.0, None, None, 1)}
