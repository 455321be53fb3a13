WITH facts AS (
    SELECT e.*, porte, m.descricao AS city, b.capital_social AS amount,
           list_transform([12, 13], lambda n: list_sum(list_transform(range(n), lambda i:
               try_cast(cnpj[n - i] AS INTEGER) * (2 + i % 8))) % 11) AS remainders
    FROM ${site_facts} e
    LEFT JOIN empresas USING (cnpj_basico)
    LEFT JOIN ${capital_band} b USING (cnpj_basico)
    LEFT JOIN municipios m ON m.id = e.cod_municipio
), checked AS (
    SELECT cnpj, concat_ws(',',
        if(regexp_full_match(cnpj, '[0-9]{14}') AND cnpj[13:] = array_to_string(
            list_transform(remainders, lambda r: if(r < 2, 0, 11 - r)), ''), NULL, 'cnpj'),
        if(situacao IS NULL, 'situacao', NULL),
        if(matriz_filial IS NULL, 'matriz_filial', NULL),
        if(regexp_full_match(trim(motivo_situacao, ' '), '[+-]?[0-9]+'), NULL, 'motivo'),
        if(opened IS NULL, 'data', NULL),
        if(city IS NULL, 'municipio', NULL),
        if(porte IS NULL, 'porte', NULL),
        if(amount IS NULL, 'capital', NULL)) AS problems
    FROM facts
)
SELECT cnpj, problems = '' AS valid, problems FROM checked
