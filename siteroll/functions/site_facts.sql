-- Every site with the values that the jobs derive from its raw columns.
SELECT *,
       coalesce(lower(situacao) = 'ativa', false) AS active,
       CASE WHEN starts_with(data_inicio_ativ, '0000') THEN NULL
            WHEN regexp_full_match(data_inicio_ativ, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(data_inicio_ativ, '%Y-%m-%d')
            WHEN regexp_full_match(data_inicio_ativ, '[0-9]{8}')
                THEN try_strptime(data_inicio_ativ, '%Y%m%d')
       END::DATE AS opened,
       CASE WHEN regexp_full_match(motivo_situacao, ' *[+-]?[0-9]+ *')
            THEN try_cast(motivo_situacao AS INTEGER) END AS reason_code,
       left(cnae_fiscal, 2) AS division
FROM estabelecimentos
