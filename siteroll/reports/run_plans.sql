SELECT nome_plano, report,
       format('projeto_{}_{}/registro_{}_{}.xlsx', lower(p.uf), nome_plano, nome_plano, ending)
           AS path,
       count(cnpj) FILTER (CASE report
           WHEN 'roster' THEN true
           WHEN 'bi' THEN active
           WHEN 'new' THEN opened BETWEEN DATE '2024-08-15' AND DATE '2024-09-15' END) AS row_count,
       column_count
FROM planos p LEFT JOIN ${plan_sites} USING (nome_plano),
     (VALUES ('roster', 'dados_receita_rais_October-2024', 55),
             ('bi', 'dados_receita_rais_BI', 38),
             ('new', 'novas_empresas_October-2024', 55)) AS reports(report, ending, column_count)
GROUP BY ALL
