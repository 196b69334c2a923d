-- Labels of every app: the title before its first colon cut to 12, 15, 20 and 30 characters.
SELECT app_id, substring(split_part(title, ':', 1), 1, 12) AS label12, substring(split_part(title, ':', 1), 1, 15) AS label15,
       substring(split_part(title, ':', 1), 1, 20) AS label20, substring(split_part(title, ':', 1), 1, 30) AS label30
FROM ({app_kpis}) AS k
