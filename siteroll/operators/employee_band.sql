SELECT cnpj,
       CASE WHEN regexp_matches(razao_social, '.{3}\p{Nd}{3}.\p{Nd}{3}') THEN 'Sim' ELSE 'Não' END
           AS mei,
       CASE WHEN mei = 'Sim' THEN '00 (MEI)'
            WHEN upper(porte) = 'MICRO EMPRESA' THEN '01 a 09 (Micro Empresa)'
            WHEN upper(porte) = 'PEQUENO PORTE' THEN '10 a 49 (Pequeno porte)'
            WHEN upper(porte) = 'DEMAIS' THEN 'acima de 50 (Demais)'
       END AS empregados_porte_BI
FROM estabelecimentos LEFT JOIN empresas USING (cnpj_basico)
