SELECT cnpj, headcount AS numero_empregados_rais_2021, empregados_porte_BI,
       coalesce(headcount::VARCHAR, empregados_porte_BI) AS empregados_both_BI
FROM ${employee_band} LEFT JOIN ${first_headcounts} USING (cnpj)
