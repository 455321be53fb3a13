WITH pointers(source_column, value, found) AS (
    SELECT 'estabelecimentos.cnpj_basico', cnpj_basico,
           cnpj_basico IN (SELECT cnpj_basico FROM empresas) FROM estabelecimentos
    UNION ALL SELECT 'simples.cnpj_basico', cnpj_basico,
           cnpj_basico IN (SELECT cnpj_basico FROM empresas) FROM simples
    UNION ALL SELECT 'socios.cnpj_basico', cnpj_basico,
           cnpj_basico IN (SELECT cnpj_basico FROM empresas) FROM socios
    UNION ALL SELECT 'rais.cnpj', cnpj, cnpj IN (SELECT cnpj FROM estabelecimentos) FROM rais
    UNION ALL SELECT 'situacoes_anteriores.cnpj', cnpj,
           cnpj IN (SELECT cnpj FROM estabelecimentos) FROM situacoes_anteriores
    UNION ALL SELECT 'estabelecimentos.cod_municipio', cod_municipio,
           cod_municipio IN (SELECT id FROM municipios) FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos.cnae_fiscal', cnae_fiscal,
           cnae_fiscal IN (SELECT id FROM cnaes) FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos.cod_pais', cod_pais,
           cod_pais IN (SELECT id FROM codigos WHERE tabela = 'paises') FROM estabelecimentos
    UNION ALL SELECT 'empresas.natureza_juridica', natureza_juridica,
           natureza_juridica IN (SELECT id FROM codigos WHERE tabela = 'naturezas_juridicas')
           FROM empresas
    UNION ALL SELECT 'empresas.qualif_resp', qualif_resp,
           qualif_resp IN (SELECT id FROM codigos WHERE tabela = 'qualificacoes') FROM empresas
    UNION ALL SELECT 'socios.qualificacao_socio', qualificacao_socio,
           qualificacao_socio IN (SELECT id FROM codigos WHERE tabela = 'qualificacoes') FROM socios
)
SELECT source_column, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(value) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS orphan_values
FROM pointers
GROUP BY ALL
