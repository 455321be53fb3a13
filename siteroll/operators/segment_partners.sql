SELECT nome_plano, e.cnpj, cnpj_basico, tipo_socio, nome_socio, cnpj_cpf_socio,
       duty.descricao AS qualificacao_socio, data_entrada, cpf_representante_legal,
       nome_representante_legal, qualificacao_rep_legal, faixa_etaria, s.cod_pais
FROM ${plan_sites} e
LEFT JOIN socios s USING (cnpj_basico)
LEFT JOIN codigos duty ON duty.tabela = 'qualificacoes' AND duty.id = s.qualificacao_socio
