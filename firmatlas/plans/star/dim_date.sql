WITH days AS (
    SELECT unnest(generate_series(DATE '1900-01-01', max(greatest(as_of, start_date, status_date)),
        INTERVAL 1 DAY))::DATE AS d
    FROM current_sites
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS year,
       ((month(d) + 5) // 6)::INT AS half,
       quarter(d)::INT AS quarter, month(d)::INT AS month_number,
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro',
        'dezembro'][month(d)] AS month_name,
       strftime(d, '%Y-%m') AS year_month, day(d)::INT AS day, isodow(d)::INT AS weekday,
       ['segunda-feira', 'terça-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sábado',
        'domingo'][isodow(d)] AS weekday_name
FROM days
UNION ALL
SELECT key, d, NULL, NULL, NULL, NULL, label, label, NULL, NULL, label
FROM (VALUES (-1, DATE '1899-12-31', 'NÃO INFORMADO'), (-2, DATE '1899-12-30', 'DATA INVÁLIDA')) special(key, d, label)
