-- The partner rows of identifiable persons.
SELECT cnpj_cpf_socio, upper(trim(s.nome_socio, ' ')) AS nome_socio, cnpj_basico, data_entrada
FROM socios s
WHERE tipo_socio = 'PESSOA FISICA' AND cnpj_cpf_socio IS NOT NULL AND trim(s.nome_socio, ' ') <> ''
