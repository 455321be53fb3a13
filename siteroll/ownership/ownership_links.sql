-- The distinct pairs in which one company owns another.
SELECT DISTINCT left(cnpj_cpf_socio, 8) AS owner, cnpj_basico AS owned
FROM socios
WHERE tipo_socio = 'PESSOA JURIDICA' AND regexp_full_match(cnpj_cpf_socio, '[0-9]{14}')
  AND owner <> owned
