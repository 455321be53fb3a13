SELECT nome_plano, cnpj, e.nome_fantasia, w.razao_social, b.mei, n.data_inicio_ativ, n.situacao,
       n.motivo_situacao, c.capital_social, w.cnae, e.cnae_fiscal, e.cnae_fiscal_secundaria,
       w.natureza_juridica, n.matriz_filial, n.porte, b.empregados_porte_BI,
       headcount AS numero_empregados_rais_2021, n.municipio, e.tipo_logradouro, e.logradouro,
       e.numero, e.complemento, e.bairro, e.cep, e.uf, e.ddd_1, e.telefone_1, e.ddd_2, e.telefone_2,
       e.ddd_fax, e.num_fax, e.email, e.data_situacao, n.opcao_simples, w.data_opcao,
       w.data_exclusao, w.opcao_mei, w.data_opcao_mei, w.data_exclusao_mei,
       w.qualificacao_responsavel, cnpj_basico, e.cnpj_ordem, e.cnpj_dv, e.nm_cidade_exterior,
       e.sit_especial, e.data_sit_especial, p.* EXCLUDE (nome_plano, cnpj_basico, sites, partners)
FROM ${plan_sites} e
JOIN ${enrich_establishments} w USING (cnpj, cnpj_basico)
JOIN ${normalize_establishments} n USING (cnpj)
JOIN ${employee_band} b USING (cnpj)
JOIN ${partner_summary} p USING (nome_plano, cnpj_basico)
LEFT JOIN ${capital_band} c USING (cnpj_basico)
LEFT JOIN ${first_headcounts} USING (cnpj)
