import json

import pytest

from siteroll.cli import main
from tests.builders import cnpj, plan, site, write_registry
from tests.sheets import read_sheets, text_rows_xml, workbook


def test_monthly_command_reads_auxiliary_files(spark, tmp_path, capsys):
    closed_site = site(1, situacao="BAIXADA", motivo_situacao="01")
    auxiliary_files = {
        "--plans": ("plans.json", json.dumps([plan("042", cnaes="0100001")]).encode()),
        "--headcount-csv": (
            "a.csv",
            f"cnpj,cnpj_raiz,qtd_vinculos_ativos\n{cnpj(1)},,12\n".encode(),
        ),
        "--reasons": (
            "a.xlsx",
            workbook(text_rows_xml(["motivo_situacao", "descricao"], ["1", "Fim"])),
        ),
        "--since-workbook": (
            "b.xlsx",
            workbook(text_rows_xml(["cnpj", "situacao"], [cnpj(1), "Ativa"])),
        ),
    }
    arguments = [
        "monthly",
        "--run-date",
        "2025-01-05",
        "--output",
        str(tmp_path / "out"),
    ]
    arguments += [
        "--data",
        write_registry(tmp_path / "data", estabelecimentos=[closed_site, site(2)]),
    ]
    for option, (filename, content) in auxiliary_files.items():
        (tmp_path / filename).write_bytes(content)
        arguments += [option, str(tmp_path / filename)]
    main(arguments)

    report_path = (
        tmp_path
        / "out/projeto_ba_042/registro_042_nova_situacao_cadastral_January-2025.xlsx"
    )
    row = dict(zip(*read_sheets(report_path)["empresas"], strict=True))
    assert (row["motivo_situacao"], row["numero_empregados_rais_2021"]) == ("Fim", 12)
    assert "inactive" in capsys.readouterr().out


def test_job_command_runs_job_by_name(spark, messy_dir, tmp_path):
    main(
        [
            "job",
            "capital_band",
            "--data",
            messy_dir,
            "--result",
            str(tmp_path / "bands"),
        ]
    )
    assert "faixa_capital_social" in spark.read.parquet(str(tmp_path / "bands")).columns


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    assert "Rings of companies that own each other" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["nothing"], ["capital_band", "--run-date", "2024-01-01"]]
)
def test_rejects_unknown_jobs_and_unsupported_options(arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        main(["job", *arguments, "--data", "anywhere"])
