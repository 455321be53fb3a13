SELECT natureza_juridica,
       if(regexp_matches(razao_social, '.{3}\p{Nd}{3}.\p{Nd}{3}'), 'Sim', 'Não') AS guessed,
       CASE opcao_mei WHEN 'S' THEN 'current'
                      WHEN 'N' THEN if(data_opcao_mei IS NULL, 'never', 'former')
                      ELSE 'unknown' END AS official,
       count(*) AS companies,
       companies / sum(companies) OVER (PARTITION BY natureza_juridica) AS share
FROM empresas LEFT JOIN simples USING (cnpj_basico)
GROUP BY natureza_juridica, guessed, official
