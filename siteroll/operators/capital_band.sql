WITH parsed AS (
    SELECT cnpj_basico,
           CASE WHEN regexp_full_match(capital_social, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trunc(try_cast(capital_social AS DOUBLE)) AS BIGINT) END AS amount
    FROM empresas
), ranked AS (
    SELECT *,
           CASE WHEN amount IS NULL THEN 13
                ELSE 1 + len(list_filter([1e4, 2e4, 3e4, 4e4, 5e4, 1e5, 1e6, 1e7, 1e8, 1e9, 1e10],
                                         lambda bound: bound < amount)) END AS band
    FROM parsed
)
SELECT cnpj_basico, amount AS capital_social,
       -- The labels of the bands, in their order.
       ['Até R$10 mil', 'R$10 mil - 20 mil', 'R$20 mil - 30 mil', 'R$30 mil - 40 mil',
        'R$40 mil - 50 mil', 'R$50 mil - 100 mil', 'R$100 mil - R$1 mi', 'R$1 mi - R$10 mi',
        'R$10 mi - R$100 mi', 'R$100 mi - R$1 bi', 'R$1 bi - R$10 bi', 'Acima de R$10 bi',
        'Não informado'][band] AS faixa_capital_social,
       band::INTEGER AS ordenando_capital_social
FROM ranked
