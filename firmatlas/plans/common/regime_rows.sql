-- Typed tax-regime rows of every month.
SELECT @code(cnpj_raiz, 8) AS root,
       if(opcao_simples IN ('S', 'N'), opcao_simples = 'S', NULL) AS in_simples,
       @date(dat_opcao_simples) AS simples_opt_in, @date(dat_exclusao_simples) AS simples_exclusion,
       if(opcao_mei IN ('S', 'N'), opcao_mei = 'S', NULL) AS in_mei,
       @date(dat_opcao_mei) AS mei_opt_in, @date(dat_exclusao_mei) AS mei_exclusion, mes_referencia AS month
FROM simples
