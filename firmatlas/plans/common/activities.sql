-- The clean directory of activities.
SELECT subclasse::INT AS activity_key, subclasse AS subclass_code, @clean(descricao_subclasse) AS subclass_name,
       @code(classe, 5) AS class_code, @clean(descricao_classe) AS class_name,
       @code(grupo, 3) AS group_code, @clean(descricao_grupo) AS group_name,
       @code(divisao, 2) AS division_code, @clean(descricao_divisao) AS division_name,
       @clean(secao) AS section_code, @clean(descricao_secao) AS section_name
FROM cnae_2
