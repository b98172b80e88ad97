SELECT list AS table_name, code, month, label FROM list_entries
WHERE list IN ('cnaes', 'municipios', 'naturezas', 'motivos', 'paises', 'qualificacoes')
