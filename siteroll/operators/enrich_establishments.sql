SELECT e.cnpj, e.cnpj_basico, e.cnae_fiscal, razao_social, capital_social, porte, ente_federativo,
       activity.descricao AS cnae, city.descricao AS municipio, form.descricao AS natureza_juridica,
       duty.descricao AS qualificacao_responsavel, country.descricao AS pais,
       s.* EXCLUDE (cnpj_basico)
FROM estabelecimentos e
LEFT JOIN empresas c USING (cnpj_basico)
LEFT JOIN simples s USING (cnpj_basico)
LEFT JOIN cnaes activity ON activity.id = e.cnae_fiscal
LEFT JOIN municipios city ON city.id = e.cod_municipio
LEFT JOIN codigos form ON form.tabela = 'naturezas_juridicas' AND form.id = c.natureza_juridica
LEFT JOIN codigos duty ON duty.tabela = 'qualificacoes' AND duty.id = c.qualif_resp
LEFT JOIN codigos country ON country.tabela = 'paises' AND country.id = e.cod_pais
