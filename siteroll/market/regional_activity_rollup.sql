SELECT (grouping(uf) + grouping(cod_municipio) + grouping(cnae_fiscal))::INTEGER AS level,
       uf, cod_municipio, cnae_fiscal, count(*) AS sites, count(*) FILTER (active) AS active_sites,
       count(DISTINCT cnpj_basico) FILTER (active) AS active_companies,
       coalesce(sum(headcount) FILTER (active), 0)::BIGINT AS employees
FROM ${site_facts} LEFT JOIN ${first_headcounts} USING (cnpj)
GROUP BY ROLLUP (uf, cod_municipio, cnae_fiscal)
