import csv
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from siteroll.schemas import LEGAL_FORMS, ROLES, SchemaError
from siteroll.sources import csv_records
from siteroll.sources.headcount_csv import get_first_filings, read_filings
from siteroll.sources.landing import land_delivery
from siteroll.sources.registry import Registry
from tests.builders import cnpj, collect_sorted, site, table, write_registry

HEADER = "observacao,qtd_vinculos_ativos,cnpj,uf,cnpj_raiz\n"


def test_reads_csv_columns_by_name_and_records_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        HEADER + ",99,001,BA,later\n" * 50 + ",-1, 3 ,BA,\n"
    )
    (tmp_path / "a.csv").write_text(
        HEADER
        + '"one, ""two""\nthree\\",0,001,BA,00\n,7,001,BA,x\n,5,,BA,x\n,6,"",BA,x\n'
    )
    assert collect_sorted(get_first_filings(read_filings(spark, tmp_path))) == [
        (" 3 ", None, -1, 1),
        ("001", "00", 0, 52),
    ]


def test_reads_spreadsheet_export_with_byte_order_mark(spark, tmp_path):
    text = "cnpj,cnpj_raiz,qtd_vinculos_ativos\r\n001,ç,4\r\n"
    (tmp_path / "a.csv").write_bytes(text.encode("utf-8-sig"))
    assert collect_sorted(get_first_filings(read_filings(spark, tmp_path))) == [
        ("001", "ç", 4, 1)
    ]


def test_record_order_is_preserved_across_input_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "a.csv").write_text(
        HEADER + "".join(f",{n},{n % 700},BA,\n" for n in range(2000))
    )
    filings_df = read_filings(spark, tmp_path)
    assert filings_df.select(F.spark_partition_id()).distinct().count() > 10
    first_rows = collect_sorted(
        get_first_filings(filings_df), "qtd_vinculos_ativos", "cnpj"
    )
    assert first_rows == [(n, str(n)) for n in range(700)]


@pytest.fixture
def small_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_large_files_with_multiline_fields_are_split(
    spark, tmp_path, small_blocks, line_end, encoding
):
    rng = Random(2)
    records = [
        (str(number), "".join(rng.choices('aç ,"\n\r\\', k=rng.randrange(1, 30))), None)
        for number in range(300)
    ]
    records[70] = ("70", "longer than a block\n" * 60, '"\n')
    for filename, chunk in (("a.csv", records[:200]), ("b.csv", records[200:])):
        with open(tmp_path / filename, "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("n", "a b", "c"), *chunk, ()]
            )
    rows = sorted(
        csv_records.read_csv(spark, tmp_path).collect(), key=lambda row: row.source_pos
    )
    assert [row[:3] for row in rows] == records
    assert len({row.source_pos.block for row in rows}) > 5


def test_csv_lines_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text('a,b\n"one\ntwo",3\n')
    csv_records.read_csv(spark, tmp_path).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
@pytest.mark.parametrize("block_bytes", ["20", "1m"])
def test_newlines_and_quotes_in_unused_columns_do_not_affect_parsing(
    spark, tmp_path, configure, block_bytes, batch_rows
):
    configure({"spark.sql.files.maxPartitionBytes": block_bytes})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    remarks = [
        *(
            '"a\r9,99,4,x"',
            '"ver nota\rrua A, 10, fundos"',
            'tubo 3" novo',
            '"\n,4,99,BA,9\n\n"',
        ),
        *('"x\n"",""\n"', '5" ou 6"', '"dito" assim', '",\n,"', "solto\r", '"fim\r\n"'),
    ]
    records = (
        f'{remark},{n},{n},{remarks[-n]},"0"\n' for n, remark in enumerate(remarks)
    )
    (tmp_path / "a.csv").write_text(HEADER + "".join(records), newline="")
    expected = [(str(n), "0", n, 1) for n in range(len(remarks))]
    assert collect_sorted(get_first_filings(read_filings(spark, tmp_path))) == expected


@pytest.mark.parametrize(
    ("other_file", "complaint"),
    [
        ('a,b\n1,"open\n2,3\n4,5\n', "never closed in .*b.csv"),
        ('a,b\n1,"open', "never closed"),
        ('a,b\n1,"open\n2,"quoted"\n', "never closed"),
        ("b,a\n1,2\n", "header"),
    ],
)
def test_unclosed_quotes_and_mismatched_headers_are_rejected(
    spark, tmp_path, other_file, complaint
):
    (tmp_path / "a.csv").write_text('a,b\n"one\ntwo",3\n')
    (tmp_path / "b.csv").write_text(other_file)
    with pytest.raises(Exception, match=complaint):
        csv_records.read_csv(spark, tmp_path).collect()


def test_schema_error_reports_missing_csv_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cnpj,qtd_vinculos_ativos\n1,2\n")
    with pytest.raises(SchemaError, match="cnpj_raiz"):
        read_filings(spark, tmp_path)


@pytest.mark.parametrize("count", ["1.5", "", "many"])
def test_non_integer_headcount_fails_load(spark, tmp_path, count):
    (tmp_path / "a.csv").write_text(f"{HEADER},1,001,BA,0\n,{count},001,BA,0\n")
    with pytest.raises(Exception, match="no integer in .*a.csv"):
        get_first_filings(read_filings(spark, tmp_path)).collect()


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    sites = [
        site(
            1,
            complemento=' a "b"\nç ',
            data_situacao=date(1970, 1, 1),
            nome_fantasia="",
        ),
        site(2, uf=""),
        site(3, cnpj="it's"),
        *(site(4, branch, uf="PE") for branch in range(40)),
    ]
    data_dir = write_registry(
        tmp_path_factory.mktemp("database"),
        estabelecimentos=sites,
        empresas=[
            {
                "cnpj_basico": "00000001",
                "razao_social": "Ação",
                "natureza_juridica": "01",
            }
        ],
        socios=[{"cnpj_basico": "00000001", "qualificacao_socio": "01"}] * 20,
        codigos=[
            {"tabela": name, "id": "01", "descricao": name}
            for name in (LEGAL_FORMS, ROLES)
        ],
    )
    return Registry.from_parquet(spark, data_dir)


def test_typed_source_with_missing_column_fails_before_writing_output(
    spark, files, tmp_path
):
    files.sites.drop("uf").write.parquet(f"{tmp_path}/estabelecimentos.parquet")
    with pytest.raises(SchemaError, match="uf is missing"):
        land_delivery(Registry.from_typed_parquet(spark, tmp_path), tmp_path / "landed")
    assert not (tmp_path / "landed").exists()
