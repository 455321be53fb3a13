WITH titled AS (
    SELECT e.*, opcao_simples, r.descricao AS reason,
           list_transform([situacao, matriz_filial, porte, m.descricao], lambda label:
               CASE WHEN label = '' THEN '' ELSE list_aggregate(
                   list_transform(regexp_extract_all(label, '\p{L}+|\P{L}+'),
                                  lambda run: upper(run[1]) || lower(run[2:])),
                   'string_agg', '') END) AS labels
    FROM ${site_facts} e
    LEFT JOIN empresas USING (cnpj_basico)
    LEFT JOIN simples USING (cnpj_basico)
    LEFT JOIN municipios m ON m.id = e.cod_municipio
    LEFT JOIN motivos r ON r.motivo_situacao = e.reason_code
)
SELECT cnpj, labels[1] AS situacao, labels[2] AS matriz_filial, labels[3] AS porte,
       labels[4] AS municipio,
       CASE opcao_simples WHEN 'S' THEN 'Sim' WHEN 'N' THEN 'Não' ELSE opcao_simples END
           AS opcao_simples,
       reason AS motivo_situacao, opened AS data_inicio_ativ, cep
FROM titled
