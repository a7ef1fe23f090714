import pytest
from compare import data_dir
from pyspark.sql import functions as F

from zonemart.plans.billing import feed as billing

# Billing lines made up for the test: a header, a short line, a long line, an empty
# line, a decimal comma, a zero and a leading-zero installation.
HEADER = billing.HEADER


def line(fields):
    return ";".join(fields).encode("latin-1")


def made_up_lines(spark):
    full = ["x"] * 73
    full[5], full[6], full[71] = "0012", "202402", "10.5"
    other = list(full)
    other[71] = "1,5"
    zero = list(full)
    zero[5], zero[71] = "0013", "0"
    rows = [
        ("billing/2024/03/01/00/00/00/a.7z", "a.csv", 1, HEADER.encode("latin-1")),
        ("billing/2024/03/01/00/00/00/a.7z", "a.csv", 2, line(full)),
        ("billing/2024/03/01/00/00/00/a.7z", "a.csv", 3, line(full[:10])),
        ("billing/2024/03/01/00/00/00/a.7z", "a.csv", 4, line(full + ["extra"])),
        ("billing/2024/03/01/00/00/00/a.7z", "a.csv", 5, b""),
        ("billing/2024/04/01/00/00/00/b.7z", "b.csv", 1, HEADER.encode("latin-1")),
        ("billing/2024/04/01/00/00/00/b.7z", "b.csv", 2, line(other)),
        ("billing/2024/04/01/00/00/00/b.7z", "b.csv", 3, line(zero)),
    ]
    return spark.createDataFrame(rows, "archive string, member string, line_no long, line binary")


def test_rows_pad_short_lines_and_drop_extra_fields(spark):
    rows = billing.billing_rows(made_up_lines(spark)).orderBy("archive", "line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 3, 4, 2, 3]
    short = rows[1]
    assert short["PERFIL"] == "x" and short["VALOR_FATURA_F"] is None
    assert rows[0]["INSTALACAO_C"] == "0012"


def test_field_count_audit_reports_every_odd_line(spark):
    got = {(r["line_no"], r["campos"]) for r in billing.field_count_audit(made_up_lines(spark)).collect()}
    assert got == {(3, 10), (4, 74), (5, 1)}


def test_inventory_checks_headers_and_counts(spark):
    inv = {r["archive"]: r for r in billing.file_inventory(made_up_lines(spark)).collect()}
    a, b = inv["billing/2024/03/01/00/00/00/a.7z"], inv["billing/2024/04/01/00/00/00/b.7z"]
    assert (a["linhas"], a["vazias"], a["fora_do_padrao"], a["cabecalho_ok"]) == (5, 1, 2, True)
    assert (b["linhas"], b["vazias"], b["fora_do_padrao"], b["cabecalho_ok"]) == (3, 0, 0, True)


def test_latest_invoice_prefers_latest_file(spark):
    got = billing.latest_invoices(billing.billing_rows(made_up_lines(spark))).collect()
    by_key = {(r["INSTALACAO_C"], r["MES_COMPETENCIA_F"]): r for r in got}
    assert by_key[("0012", "202402")]["archive"].endswith("b.7z")
    assert by_key[("0012", "202402")]["VALOR_FATURA_F"] == "1,5"


def test_monthly_average_counts_zeros_and_skips_unreadable(spark):
    got = billing.monthly_average(billing.billing_rows(made_up_lines(spark))).collect()
    assert len(got) == 1
    assert abs(got[0]["TotalMensal"] - (10.5 + 10.5 + 0) / 3) < 1e-5
    assert got[0]["teste"] == "7.00"


def test_completeness_treats_zero_as_missing(spark):
    rows = billing.billing_rows(made_up_lines(spark), keep_position=False)
    value = {r["coluna"]: r["percentual"] for r in billing.completeness(rows).collect()}["VALOR_FATURA_F"]
    assert billing.cleaned_rows(rows).where("VALOR_FATURA_F IS NULL").count() == 2
    # five rows: two 10.5, one '1,5', one zero (now missing), one short line (missing)
    assert value == pytest.approx(40.0)


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    rows = billing.billing_rows(billing.read_lines(spark, folder), keep_position=False)
    exact = rows.agg(*[F.count_distinct(c).alias(c) for c in billing.FIELDS]).first().asDict()
    approx = {r["coluna"]: r["distintos"] for r in billing.billing_distinct_counts_approx(spark, folder).collect()}
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, (name, approx[name], n)


def test_quantiles_within_one_percent_rank(spark):
    folder = data_dir("sf0.01")
    rows = billing.billing_rows(billing.read_lines(spark, folder))
    values = (rows.select(F.col("MES_COMPETENCIA_F").alias("m"), billing.to_double("VALOR_FATURA_F").alias("v"))
              .where("m IS NOT NULL AND v IS NOT NULL").toPandas())
    got = billing.invoice_value_quantiles_monthly(spark, folder).toPandas()
    assert len(got) == values["m"].nunique()
    for _, r in got.iterrows():
        vs = sorted(values.loc[values["m"] == r["anoMes"], "v"])
        n = len(vs)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = max(0, int((q - 0.01) * n) - 1)
            hi = min(n - 1, int((q + 0.01) * n) + 1)
            assert vs[lo] <= r[col] <= vs[hi], (r["anoMes"], q, r[col])


def test_fields_follow_each_files_own_header(spark):
    # A file whose header lists the fields in another order, made up for the test.
    names = list(reversed(billing.FIELDS))
    values = [f"v{i}" for i in range(73)]
    rows = [
        ("billing/2024/05/01/00/00/00/c.7z", "c.csv", 1, ";".join(names).encode("latin-1")),
        ("billing/2024/05/01/00/00/00/c.7z", "c.csv", 2, ";".join(values).encode("latin-1")),
        ("billing/2024/05/01/00/00/00/d.7z", "d.csv", 2, ";".join(values).encode("latin-1")),
    ]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no long, line binary")
    assert not billing.headers_are_standard(lines)
    got = {r["archive"][-4:]: r for r in billing.billing_rows(lines).collect()}
    assert got["c.7z"]["OUTROS_PROD_SERV"] == "v0" and got["c.7z"]["CONTA_CONTRATO_C"] == "v72"
    assert got["d.7z"]["CONTA_CONTRATO_C"] == "v0"  # no header line: the standard order
    standard = billing.billing_rows(made_up_lines(spark), by_header=True).orderBy("archive", "line_no").collect()
    positional = billing.billing_rows(made_up_lines(spark), by_header=False).orderBy("archive", "line_no").collect()
    assert standard == positional


def test_files_of_one_archive_keep_their_own_headers(spark):
    # Two files in one archive, made up for the test: one in the standard order, one reversed with its header landed twice.
    archive = "billing/2024/05/02/00/00/00/f.7z"
    values = ";".join(f"v{i}" for i in range(73)).encode("latin-1")
    odd = ";".join(reversed(billing.FIELDS)).encode("latin-1")
    rows = [
        (archive, "one.csv", 1, HEADER.encode("latin-1")), (archive, "one.csv", 2, values),
        (archive, "two.csv", 1, odd), (archive, "two.csv", 1, odd), (archive, "two.csv", 2, values),
    ]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no long, line binary")
    got = sorted(r["CONTA_CONTRATO_C"] for r in billing.billing_rows(lines).collect())
    assert got == ["v0", "v72"]


def test_audit_counts_header_lines_too(spark):
    rows = [("billing/2024/06/01/00/00/00/e.7z", "e.csv", 1, b"WRONG;HEADER")]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no long, line binary")
    got = [(r["line_no"], r["campos"]) for r in billing.field_count_audit(lines).collect()]
    assert got == [(1, 2)]
    assert billing.file_inventory(lines).first()["cabecalho_ok"] is False
