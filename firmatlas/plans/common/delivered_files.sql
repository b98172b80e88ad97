-- Each delivery with its entity, if it has one.
SELECT *, nullif(lower(regexp_extract(nome, '^(Empresas|Estabelecimentos)\d+\.zip$', 1) || regexp_extract(
           nome, '^(Simples|Cnaes|Municipios|Naturezas|Motivos|Paises|Qualificacoes)\.zip$', 1)), '') AS entity
FROM arquivos
