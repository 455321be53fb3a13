SELECT nome_plano, cnpj, cnpj_basico, uf, cod_municipio, cnae_fiscal, situacao
FROM ${plan_sites}
