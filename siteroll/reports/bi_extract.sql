SELECT nome_plano, cnpj, nome_fantasia, razao_social, mei, data_inicio_ativ, situacao,
       r.capital_social, cnae, cnae_fiscal, cnae_fiscal_secundaria, natureza_juridica,
       matriz_filial, porte, numero_empregados_rais_2021,
       coalesce(faixa_capital_social, 'Não informado') AS faixa_capital_social,
       '' AS numero_empregados_por_porte,
       coalesce(numero_empregados_rais_2021::VARCHAR, empregados_porte_BI) AS empregados_both_BI,
       empregados_porte_BI, municipio, tipo_logradouro, logradouro, numero, complemento, bairro, uf,
       cep, email, telefone_1, telefone_2, data_situacao, opcao_simples, data_opcao, data_exclusao,
       opcao_mei, data_opcao_mei, data_exclusao_mei, qtd_socios, nome_socio
FROM ${roster} r LEFT JOIN ${capital_band} USING (cnpj_basico)
WHERE situacao = 'Ativa'
