import datetime as dt
import io
import os
import tarfile
import zipfile

from zonemart.plans.billing.feed import HEADER, billing_rows
from zonemart.plans.feeds import landed
from zonemart.sources.archives import scan_archives
from zonemart.sources.files import scan_csv_tolerant
from zonemart.sources.workbooks import scan_workbooks

from pyspark.sql.types import StringType, StructField, StructType


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as f:
        f.write(text)


def xlsx(sheets):
    """A minimal workbook: {sheet name: list of rows of str|float|None}."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        shared = []
        for i, rows in enumerate(sheets.values(), 1):
            body = []
            for r, row in enumerate(rows, 1):
                cells = []
                for c, v in enumerate(row):
                    ref = f"{chr(65 + c)}{r}"
                    if v is None:
                        continue
                    if isinstance(v, str):
                        shared.append(v)
                        cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                    else:
                        cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_tariff_feed_renames_and_casts(spark, tmp_dir):
    # Tariff drop made up for the test.
    write(os.path.join(tmp_dir, "tariffs/aneel/2024/05/09/10/00/00/tarifas.csv"),
          "Data Aniversario;Distribuidora;Posto;TUSD_APLICACAO;TE_APLICACAO;TOTAL_APLICACAO\n"
          "2024-04-22;DIST A;Ponta;100.5;200,1;-\n")
    got = landed.feed_tariffs(spark, tmp_dir, "aneel", run_date="2024-05-09").collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert set(r) == {"Data", "Distribuidora", "Posto", "TUSD_Aplicacao", "TE_Aplicacao", "Total_Aplicacao",
                      "data_hora_processamento"}
    assert (r["TUSD_Aplicacao"], r["TE_Aplicacao"], r["Total_Aplicacao"]) == (100.5, None, None)


def test_generation_registry_reads_every_drop_of_the_day(spark, tmp_dir):
    for hh in ("01", "02"):
        write(os.path.join(tmp_dir, f"generation_registry/2024/05/09/{hh}/00/00/empreendimento-geracao-distribuida.csv"),
              "CodEmpreendimento;MdaPotenciaInstaladaKW\nGD1;10.5\n")
    write(os.path.join(tmp_dir, "generation_registry/2024/05/10/01/00/00/empreendimento-geracao-distribuida.csv"),
          "CodEmpreendimento;MdaPotenciaInstaladaKW\nGD2;3\n")
    got = landed.feed_generation_registry(spark, tmp_dir, "2024-05-09").collect()
    assert [r["CodEmpreendimento"] for r in got] == ["GD1", "GD1"]


def test_a_late_drop_widens_registry_types(spark, tmp_dir):
    # Registry drops made up for the test.
    days = {"08": "GD1;5;00123;2024-01-01;\nGD2;7;;2024-02-30;x", "09": "GD3;5.5;4;2024-01-03;y", "10": "GD4;8;77;2024-01-04;"}
    evidence, found = os.path.join(tmp_dir, "evidence"), {}
    for day, rows in days.items():
        write(os.path.join(tmp_dir, f"generation_registry/2024/05/{day}/01/00/00/empreendimento-geracao-distribuida.csv"), f"cod;kw;cep;dia;nota\n{rows}\n")
        found[day] = landed.feed_generation_registry(spark, tmp_dir, f"2024-05-{day}", evidence=evidence)
    kinds = {day: [t for _, t in df.dtypes] for day, df in found.items()}
    assert kinds["08"] == ["string", "bigint", "string", "string", "string"]
    assert kinds["09"] == kinds["10"] == ["string", "double", "string", "string", "string"]
    assert [tuple(r) for r in found["10"].collect()] == [("GD4", 8.0, "77", "2024-01-04", None)]
    alone = landed.feed_generation_registry(spark, tmp_dir, "2024-05-10")
    assert [t for _, t in alone.dtypes] == ["string", "bigint", "bigint", "date", "string"]
    assert landed.feed_generation_registry(spark, tmp_dir).count() == 4


def test_workbook_sheets_decode_on_executors(spark, tmp_dir):
    data = xlsx({"2023": [["Mês", "Volume (MWm)"], ["jan", 1.0]],
                 "2024": [["Mês", "Volume (MWm)", "Prazo Inicio ", "Desconto %"],
                          ["fev", 2.5, 45292, "10"], ["mar", None, "2024-03-01", None]]})
    path = os.path.join(tmp_dir, "sales", "vendas.xlsx")
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as f:
        f.write(data)
    rows = scan_workbooks(spark, os.path.dirname(path), sheet="2024")
    got = sorted((r.asDict() for r in landed.sales_frame(rows, dt.datetime(2025, 1, 1)).collect()),
                 key=lambda r: r["Mes"])
    assert got[0]["Volume_MWm"] == 2.5 and got[0]["Prazo_Inicio"] == dt.date(2024, 1, 1)
    assert got[0]["Desconto_Perc"] == "10"
    assert got[1]["Volume_MWm"] is None and got[1]["Prazo_Inicio"] == dt.date(2024, 3, 1)


def test_archives_become_billing_lines(spark, tmp_dir):
    # A billing file made up for the test, in a ZIP and in a tar archive.
    text = (HEADER + "\r\n" + ";".join(["0001"] * 73) + "\r\n\r\n" + "João;x\r\n").encode("latin-1")
    folder = os.path.join(tmp_dir, "billing/2024/05/09/10/00/00")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "a.zip"), "w") as z:
        z.writestr("faturas/a.csv", text)
    with tarfile.open(os.path.join(folder, "b.tar"), "w") as t:
        info = tarfile.TarInfo("faturas/b.csv")
        info.size = len(text)
        t.addfile(info, io.BytesIO(text))
    lines = scan_archives(spark, tmp_dir)
    got = sorted((r["member"], r["line_no"], bytes(r["line"])) for r in lines.collect())
    assert [(m, n) for m, n, _ in got] == [("a.csv", i) for i in range(1, 5)] + [("b.csv", i) for i in range(1, 5)]
    assert got[3][2].decode("latin-1") == "João;x"
    rows = billing_rows(lines).collect()
    assert len(rows) == 4 and {r["CONTA_CONTRATO_C"] for r in rows} == {"0001", "João"}


def test_tolerant_csv_keeps_rejects(spark, tmp_dir):
    write(os.path.join(tmp_dir, "x.csv"), "a;b\n1;2\n3\n4;5;6\n", encoding="latin-1")
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    good, bad = scan_csv_tolerant(spark, os.path.join(tmp_dir, "x.csv"), schema)
    assert [tuple(r) for r in good.collect()] == [("1", "2")]
    assert bad.count() == 2


def test_deals_snapshot_and_history(spark, tmp_dir):
    write(os.path.join(tmp_dir, "deals.csv"), "Negócio;Tipo de Operação;Desconto EGV (%)\nN1;Compra;10\n")
    snaps = os.path.join(tmp_dir, "snapshots")
    frame = landed.feed_deals_snapshot(spark, os.path.join(tmp_dir, "deals.csv"), snaps,
                                       run_ts=dt.datetime(2024, 5, 9, 12), grain="day")
    assert frame.columns == ["negocio", "tipo_de_operacao", "desconto_egv_perc"]
    history = landed.feed_deals_history(spark, snaps, 2024, run_ts=dt.datetime(2024, 6, 1))
    assert history.count() == 1 and "data_hora_processamento" in history.columns


def test_a_rerun_of_the_deals_history_replaces_its_year(spark, tmp_dir):
    # Deals made up for the test, in snapshots of two years.
    name = "deals_history_" + os.path.basename(tmp_dir).replace("-", "_").lower()
    for year in (2023, 2024):
        write(os.path.join(tmp_dir, "deals.csv"), f"Negocio\nN{year}\n")
        landed.feed_deals_snapshot(spark, os.path.join(tmp_dir, "deals.csv"), os.path.join(tmp_dir, "snapshots"),
                                   run_ts=dt.datetime(year, 5, 9, 12))
    try:
        for year in (2023, 2024, 2024):
            landed.feed_deals_history(spark, os.path.join(tmp_dir, "snapshots"), year, name)
        got = sorted((r["negocio"], r["ano"]) for r in spark.table(name).collect())
        assert got == [("N2023", 2023), ("N2024", 2024)]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_active_contracts_snapshot_history(spark, tmp_dir):
    for day in ("09", "10"):
        write(os.path.join(tmp_dir, f"contracts/2024/05/{day}/06/00/00/vigent_contracts.csv"), f"contrato;volume\nC{day};1.5\n")
    target = os.path.join(tmp_dir, "trusted")
    for day in ("2024-05-09", "2024-05-10", "2024-05-10"):
        landed.append_snapshot(landed.feed_active_contracts(spark, tmp_dir, day), target)
    got = sorted((r["contrato"], str(r["data_execucao"])) for r in spark.read.parquet(target).collect())
    assert got == [("C09", "2024-05-09"), ("C10", "2024-05-10")]


def test_billing_feed_stamps_text(spark):
    from compare import data_dir

    got = landed.feed_billing(spark, data_dir("sf0.001"), run_ts=dt.datetime(2025, 1, 1, 3)).first()
    assert got["data_hora_processamento"] == "2025-01-01 00:00:00"


def test_tariff_workbook_to_date_partitions(spark, tmp_dir):
    # A tariff workbook made up for the test: Excel serial dates and one ISO date.
    data = xlsx({"Tarifas": [["Data", "Distribuidora", "TUSD"], [45292, "DIST A", 10.5], ["2024-02-01", "DIST B", None]]})
    folder = os.path.join(tmp_dir, "tariffs/2024/05/09/10/00/00")
    os.makedirs(folder)
    with open(os.path.join(folder, "tarifas.xlsx"), "wb") as f:
        f.write(data)
    frame = landed.feed_tariff_workbook(spark, tmp_dir, run_date="2024-05-09")
    got = sorted((r["Data"], r["Distribuidora"], r["TUSD"]) for r in frame.collect())
    assert got == [(dt.date(2024, 1, 1), "DIST A", "10.5"), (dt.date(2024, 2, 1), "DIST B", None)]
    target = os.path.join(tmp_dir, "trusted_tariffs")
    landed.write_tariff_workbook(frame, target)
    assert sorted(os.listdir(target))[:2] == ["Data=2024-01-01", "Data=2024-02-01"]
    landed_path = landed.land_workbook(spark, folder, os.path.join(tmp_dir, "raw"), run_ts=dt.datetime(2024, 5, 9, 10))
    assert landed_path.endswith("2024/05/09/10/00/00")
    assert spark.read.parquet(landed_path).count() == 2


def test_archives_are_ingested_once(spark, tmp_dir):
    from zonemart.sources.archives import ingest_archives

    # Billing archives made up for the test.
    landing = os.path.join(tmp_dir, "landing")
    target, ckpt = os.path.join(tmp_dir, "lines"), os.path.join(tmp_dir, "ckpt")

    def land(name, n_lines):
        folder = os.path.join(landing, "billing/2024/05/09", name)
        os.makedirs(folder)
        with zipfile.ZipFile(os.path.join(folder, f"{name}.zip"), "w") as z:
            z.writestr(f"faturas/{name}.csv", "\n".join([HEADER] + ["x"] * n_lines) + "\n")

    land("a", 2)
    ingest_archives(spark, landing, target, ckpt)
    ingest_archives(spark, landing, target, ckpt)
    assert spark.read.parquet(target).count() == 3
    land("b", 4)
    ingest_archives(spark, landing, target, ckpt)
    got = spark.read.parquet(target)
    assert got.count() == 8
    assert {r["member"] for r in got.select("member").distinct().collect()} == {"a.csv", "b.csv"}
