"""Input table schemas. Codes are strings to preserve leading zeros."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DatetimeType,
    FractionalType,
    StringType,
    StructType,
)

SCHEMAS = {
    "estabelecimentos": """
        cnpj string, cnpj_basico string, cnpj_ordem string, cnpj_dv string, matriz_filial string,
        nome_fantasia string, situacao string, data_situacao date, motivo_situacao string,
        nm_cidade_exterior string, cod_pais string, data_inicio_ativ string, cnae_fiscal string,
        cnae_fiscal_secundaria string, tipo_logradouro string, logradouro string, numero string,
        complemento string, bairro string, cep string, uf string, cod_municipio string,
        ddd_1 string, telefone_1 string, ddd_2 string, telefone_2 string, ddd_fax string,
        num_fax string, email string, sit_especial string, data_sit_especial date
    """,
    "empresas": """
        cnpj_basico string, razao_social string, natureza_juridica string, qualif_resp string,
        capital_social string, porte string, ente_federativo string
    """,
    "simples": """
        cnpj_basico string, opcao_simples string, data_opcao date, data_exclusao date,
        opcao_mei string, data_opcao_mei date, data_exclusao_mei date
    """,
    "socios": """
        cnpj string, cnpj_basico string, tipo_socio string, nome_socio string,
        cnpj_cpf_socio string, qualificacao_socio string, data_entrada date, cod_pais string,
        cpf_representante_legal string, nome_representante_legal string,
        qualificacao_rep_legal string, faixa_etaria string
    """,
    "rais": "source_pos bigint, cnpj_raiz string, cnpj string, qtd_vinculos_ativos bigint",
    "situacoes_anteriores": """
        cnpj string, situacao string, nome_plano string, mes_referencia date,
        gravado_em timestamp_ntz
    """,
    "planilhas": "caminho string, nome_plano string, modificado_em timestamp_ntz, conteudo binary",
    "planos": "nome_plano string, cidades array<string>, cnaes array<string>, uf string",
    "municipios": "id string, descricao string",
    "cnaes": "id string, descricao string",
    "codigos": "tabela string, id string, descricao string",
    "motivos": "motivo_situacao bigint, descricao string",
}

# Maps each table that has a previous snapshot to that snapshot's name. Both share a schema.
PREVIOUS_TABLES = {
    name: f"{name}_anteriores" for name in ("estabelecimentos", "empresas", "socios")
}
SCHEMAS |= {
    previous_name: SCHEMAS[name] for name, previous_name in PREVIOUS_TABLES.items()
}

# Values of the tabela column that identify the lookup tables stored in codigos.
LEGAL_FORMS = "naturezas_juridicas"
ROLES = "qualificacoes"
COUNTRIES = "paises"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def get_schema(table_name: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table_name])


def validate_schema(table_name: str, df: DataFrame) -> None:
    """Raise a ``SchemaError`` listing any missing or mistyped columns. Extra ones are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in get_schema(table_name):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def conform_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types.

    For string columns, timestamps are formatted as dates (``2024-08-15``) and whole numbers as
    plain digits. A missing column raises a ``SchemaError``.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    target_schema = get_schema(table_name)
    if missing := [name for name in target_schema.names if name not in source_fields]:
        raise SchemaError(
            f"{table_name}: {'; '.join(f'{name} is missing' for name in missing)}"
        )
    columns = []
    for field in target_schema:
        column = F.col(source_fields[field.name].name)
        if field.dataType == StringType():
            column = _cast_to_string(column, source_fields[field.name].dataType)
        columns.append(column.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def _cast_to_string(column: Column, source_type: DataType) -> Column:
    if isinstance(source_type, DatetimeType):
        return column.cast("date").cast("string")
    if isinstance(source_type, FractionalType):
        as_bigint = column.try_cast("bigint")
        return F.when(as_bigint == column, as_bigint.cast("string")).otherwise(
            column.cast("string")
        )
    return column.cast("string")
