"""Report columns and file names. Downstream consumers depend on both."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteroll.period import RunMonth

SHEET_NAME = "empresas"
DEFAULT_PREFIX = "registro"

# Roster columns, in the order delivered to the labor unions.
ROSTER_COLUMNS = """
    cnpj nome_fantasia razao_social mei data_inicio_ativ situacao motivo_situacao capital_social
    cnae cnae_fiscal cnae_fiscal_secundaria natureza_juridica matriz_filial porte
    empregados_porte_BI numero_empregados_rais_2021 municipio tipo_logradouro logradouro numero
    complemento bairro cep uf ddd_1 telefone_1 ddd_2 telefone_2 ddd_fax num_fax email
    data_situacao opcao_simples data_opcao data_exclusao opcao_mei data_opcao_mei
    data_exclusao_mei qualificacao_responsavel cnpj_basico cnpj_ordem cnpj_dv nm_cidade_exterior
    sit_especial data_sit_especial qtd_socios tipo_socio nome_socio cnpj_cpf_socio
    qualificacao_socio data_entrada cpf_representante_legal nome_representante_legal
    qualificacao_rep_legal faixa_etaria
""".split()

# Dashboard extract columns, in the order the dashboards expect.
BI_COLUMNS = """
    cnpj nome_fantasia razao_social mei data_inicio_ativ situacao capital_social cnae cnae_fiscal
    cnae_fiscal_secundaria natureza_juridica matriz_filial porte numero_empregados_rais_2021
    faixa_capital_social numero_empregados_por_porte empregados_both_BI empregados_porte_BI
    municipio tipo_logradouro logradouro numero complemento bairro uf cep email telefone_1
    telefone_2 data_situacao opcao_simples data_opcao data_exclusao opcao_mei data_opcao_mei
    data_exclusao_mei qtd_socios nome_socio
""".split()


@dataclass(frozen=True)
class ReportType:
    """A report type and its file name suffix."""

    name: str
    file_ending: str

    def paths(self, plans: DataFrame, month: RunMonth, prefix: str) -> DataFrame:
        """Return each plan with the ``path`` of its workbook, relative to the output directory."""
        plan_name = _escape_path_segment(F.col("nome_plano"))
        path = F.format_string(
            "projeto_%s_%s/%s_%s_%s.xlsx",
            _escape_path_segment(F.lower("uf")),
            plan_name,
            _escape_path_segment(F.lit(prefix)),
            plan_name,
            F.lit(self.file_ending.format(month=month.label)),
        )
        return plans.select("nome_plano", path.alias("path"))


# The dashboard extract has no month in its file name, so each run overwrites the previous file.
ROSTER = ReportType("roster", "dados_receita_rais_{month}")
BI = ReportType("bi", "dados_receita_rais_BI")
NEW = ReportType("new", "novas_empresas_{month}")
INACTIVE = ReportType("inactive", "nova_situacao_cadastral_{month}")


def _escape_path_segment(segment: Column) -> Column:
    """Percent-encode slashes to prevent path traversal and path collisions."""
    percent_escaped = F.regexp_replace(segment, "%(?=2F|25)", "%25")
    return F.replace(percent_escaped, F.lit("/"), F.lit("%2F"))
