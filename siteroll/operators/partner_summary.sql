-- Counts the joined rows literally, where the job multiplies.
SELECT nome_plano, cnpj_basico,
       count(DISTINCT e.cnpj) OVER company AS sites,
       count(s.cnpj_basico) OVER company // sites AS partners,
       count(*) OVER company AS qtd_socios,
       tipo_socio, nome_socio, cnpj_cpf_socio, duty.descricao AS qualificacao_socio, data_entrada,
       cpf_representante_legal, nome_representante_legal, qualificacao_rep_legal, faixa_etaria
FROM ${plan_sites} e
LEFT JOIN socios s USING (cnpj_basico)
LEFT JOIN codigos duty ON duty.tabela = 'qualificacoes' AND duty.id = s.qualificacao_socio
WINDOW company AS (PARTITION BY nome_plano, cnpj_basico)
QUALIFY 1 = row_number() OVER (
    company ORDER BY data_entrada, nome_socio, s.cnpj, tipo_socio, cnpj_cpf_socio,
                     s.qualificacao_socio, s.cod_pais, cpf_representante_legal,
                     nome_representante_legal, qualificacao_rep_legal, faixa_etaria
)
