SELECT record_id, fields[1] AS cnpj_raiz, fields[2] AS cnpj_ordem, fields[3] AS cnpj_dv, fields[4] AS ind_matriz_filial,
       fields[5] AS nome_fantasia, fields[6] AS situacao, fields[7] AS dat_situacao, fields[8] AS mot_situacao,
       fields[9] AS cidade_exterior, fields[10] AS pais, fields[11] AS dat_inicio_atividade,
       fields[12] AS cnae_principal,
       fields[13] AS cnaes_secundarios, fields[14] AS tip_logradouro, fields[15] AS logradouro,
       fields[16] AS num_logradouro,
       fields[17] AS compl_logradouro, fields[18] AS bairro, fields[19] AS cep, fields[20] AS uf,
       fields[21] AS municipio,
       fields[22] AS ddd1, fields[23] AS tel1, fields[24] AS ddd2, fields[25] AS tel2, fields[26] AS ddd_fax,
       fields[27] AS fax, fields[28] AS email, fields[29] AS sit_especial, fields[30] AS dat_sit_especial,
       archive AS arquivo_origem, month AS mes_referencia, extract_date AS data_referencia
FROM delivered_records
WHERE entity = 'estabelecimentos' AND well_formed
