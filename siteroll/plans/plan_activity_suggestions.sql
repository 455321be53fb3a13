WITH members AS ${plan_sites}, practised AS (
    SELECT nome_plano, trim(entry, ' ') AS cnae, count(DISTINCT cnpj) AS practising_sites
    FROM members, unnest(string_split(cnae_fiscal_secundaria, ',')) AS entries(entry)
    WHERE active AND cnae <> ''
    GROUP BY ALL
), gained AS (
    SELECT nome_plano, cnae_fiscal AS cnae, count(*) AS uncovered_sites
    FROM ${site_facts} e
    ANTI JOIN members USING (cnpj)
    JOIN municipios m ON m.id = e.cod_municipio
    JOIN planos p ON p.uf = e.uf
    WHERE active AND list_contains(p.cidades, m.descricao)
    GROUP BY ALL
)
SELECT nome_plano, cnae, practising_sites, uncovered_sites
FROM practised JOIN gained USING (nome_plano, cnae)
