WITH usual AS (
    SELECT cod_municipio, uf AS usual_state
    FROM estabelecimentos
    WHERE uf IS NOT NULL
    GROUP BY cod_municipio, uf
    QUALIFY row_number() OVER (PARTITION BY cod_municipio ORDER BY count(*) DESC, uf) = 1
), repaired_sites AS (
    SELECT e.*, descricao, unnest(list_distinct([uf, usual_state])) AS state,
           strip_accents(upper(trim(descricao, ' '))) AS city,
           format('{:0>7}', trim(cnae_fiscal, ' ')) AS activity
    FROM estabelecimentos e
    JOIN municipios ON id = cod_municipio
    LEFT JOIN usual USING (cod_municipio)
), repaired_plans AS (
    SELECT *, list_transform(cidades, lambda name: strip_accents(upper(trim(name, ' ')))) AS cities,
           list_transform(p.cnaes, lambda code: format('{:0>7}', trim(code, ' '))) AS activities
    FROM planos p
)
SELECT nome_plano, cnpj, e.uf, cod_municipio, cnae_fiscal,
       concat_ws(',', if(e.uf = p.uf, NULL, 'state'),
                 if(list_contains(cidades, descricao), NULL, 'city'),
                 if(list_contains(p.cnaes, cnae_fiscal), NULL, 'activity')) AS causes
FROM repaired_sites e JOIN repaired_plans p ON p.uf = state
WHERE list_contains(cities, city) AND list_contains(activities, activity) AND causes <> ''
