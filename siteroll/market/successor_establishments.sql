WITH located AS (
    SELECT *, list_transform([cod_municipio, cep, logradouro, numero, cnae_fiscal],
                             lambda part: upper(trim(coalesce(part, ''), ' '))) AS premises
    FROM ${site_facts}
    WHERE NOT list_contains(premises, '')
)
SELECT closed.cnpj, later.cnpj AS successor_cnpj, closed.data_situacao AS closed_on,
       later.opened AS opened_on, (opened_on - closed_on)::INTEGER AS gap_days
FROM located closed JOIN located later USING (premises)
WHERE NOT closed.active AND later.cnpj_basico <> closed.cnpj_basico AND gap_days BETWEEN 0 AND 365
QUALIFY row_number() OVER (PARTITION BY closed.cnpj ORDER BY later.opened, later.cnpj) = 1
