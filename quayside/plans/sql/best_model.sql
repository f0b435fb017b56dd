WITH m AS (SELECT Stage, regexp_replace(regexp_replace(Model, '-[0-9]+$', ''), '^RS\(PTA\)', 'RS') AS Model, avg(TP_R0p5_T0) AS TP_R0p5_T0, avg(TP_R0p5_T5) AS TP_R0p5_T5, avg(TP_R0p5_T10) AS TP_R0p5_T10, avg(TP_R0p5_T15) AS TP_R0p5_T15, avg(TP_R1p0_T0) AS TP_R1p0_T0, avg(TP_R1p0_T5) AS TP_R1p0_T5, avg(TP_R1p0_T10) AS TP_R1p0_T10, avg(TP_R1p0_T15) AS TP_R1p0_T15, avg(TE_R0p5_T0) AS TE_R0p5_T0, avg(TE_R0p5_T5) AS TE_R0p5_T5, avg(TE_R0p5_T10) AS TE_R0p5_T10, avg(TE_R0p5_T15) AS TE_R0p5_T15, avg(TE_R1p0_T0) AS TE_R1p0_T0, avg(TE_R1p0_T5) AS TE_R1p0_T5, avg(TE_R1p0_T10) AS TE_R1p0_T10, avg(TE_R1p0_T15) AS TE_R1p0_T15, avg(WT_R0p5_T0) AS WT_R0p5_T0, avg(WT_R0p5_T5) AS WT_R0p5_T5, avg(WT_R0p5_T10) AS WT_R0p5_T10, avg(WT_R0p5_T15) AS WT_R0p5_T15, avg(WT_R1p0_T0) AS WT_R1p0_T0, avg(WT_R1p0_T5) AS WT_R1p0_T5, avg(WT_R1p0_T10) AS WT_R1p0_T10, avg(WT_R1p0_T15) AS WT_R1p0_T15, avg(Var_R0p5_E0p2) AS Var_R0p5_E0p2, avg(Var_R0p5_E0p5) AS Var_R0p5_E0p5, avg(Var_R0p5_E0p8) AS Var_R0p5_E0p8, avg(Var_R0p5_E0p9) AS Var_R0p5_E0p9, avg(Var_R1p0_E0p2) AS Var_R1p0_E0p2, avg(Var_R1p0_E0p5) AS Var_R1p0_E0p5, avg(Var_R1p0_E0p8) AS Var_R1p0_E0p8, avg(Var_R1p0_E0p9) AS Var_R1p0_E0p9, avg(Cvar_R0p5_E0p2) AS Cvar_R0p5_E0p2, avg(Cvar_R0p5_E0p5) AS Cvar_R0p5_E0p5, avg(Cvar_R0p5_E0p8) AS Cvar_R0p5_E0p8, avg(Cvar_R0p5_E0p9) AS Cvar_R0p5_E0p9, avg(Cvar_R1p0_E0p2) AS Cvar_R1p0_E0p2, avg(Cvar_R1p0_E0p5) AS Cvar_R1p0_E0p5, avg(Cvar_R1p0_E0p8) AS Cvar_R1p0_E0p8, avg(Cvar_R1p0_E0p9) AS Cvar_R1p0_E0p9 FROM experiment_results GROUP BY 1, 2),
l AS (SELECT Stage, Model, 'TP_R0p5_T0' AS indicator, TP_R0p5_T0 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R0p5_T5' AS indicator, TP_R0p5_T5 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R0p5_T10' AS indicator, TP_R0p5_T10 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R0p5_T15' AS indicator, TP_R0p5_T15 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R1p0_T0' AS indicator, TP_R1p0_T0 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R1p0_T5' AS indicator, TP_R1p0_T5 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R1p0_T10' AS indicator, TP_R1p0_T10 AS v FROM m UNION ALL SELECT Stage, Model, 'TP_R1p0_T15' AS indicator, TP_R1p0_T15 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R0p5_T0' AS indicator, TE_R0p5_T0 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R0p5_T5' AS indicator, TE_R0p5_T5 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R0p5_T10' AS indicator, TE_R0p5_T10 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R0p5_T15' AS indicator, TE_R0p5_T15 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R1p0_T0' AS indicator, TE_R1p0_T0 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R1p0_T5' AS indicator, TE_R1p0_T5 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R1p0_T10' AS indicator, TE_R1p0_T10 AS v FROM m UNION ALL SELECT Stage, Model, 'TE_R1p0_T15' AS indicator, TE_R1p0_T15 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R0p5_T0' AS indicator, WT_R0p5_T0 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R0p5_T5' AS indicator, WT_R0p5_T5 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R0p5_T10' AS indicator, WT_R0p5_T10 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R0p5_T15' AS indicator, WT_R0p5_T15 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R1p0_T0' AS indicator, WT_R1p0_T0 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R1p0_T5' AS indicator, WT_R1p0_T5 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R1p0_T10' AS indicator, WT_R1p0_T10 AS v FROM m UNION ALL SELECT Stage, Model, 'WT_R1p0_T15' AS indicator, WT_R1p0_T15 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R0p5_E0p2' AS indicator, Var_R0p5_E0p2 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R0p5_E0p5' AS indicator, Var_R0p5_E0p5 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R0p5_E0p8' AS indicator, Var_R0p5_E0p8 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R0p5_E0p9' AS indicator, Var_R0p5_E0p9 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R1p0_E0p2' AS indicator, Var_R1p0_E0p2 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R1p0_E0p5' AS indicator, Var_R1p0_E0p5 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R1p0_E0p8' AS indicator, Var_R1p0_E0p8 AS v FROM m UNION ALL SELECT Stage, Model, 'Var_R1p0_E0p9' AS indicator, Var_R1p0_E0p9 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R0p5_E0p2' AS indicator, Cvar_R0p5_E0p2 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R0p5_E0p5' AS indicator, Cvar_R0p5_E0p5 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R0p5_E0p8' AS indicator, Cvar_R0p5_E0p8 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R0p5_E0p9' AS indicator, Cvar_R0p5_E0p9 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R1p0_E0p2' AS indicator, Cvar_R1p0_E0p2 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R1p0_E0p5' AS indicator, Cvar_R1p0_E0p5 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R1p0_E0p8' AS indicator, Cvar_R1p0_E0p8 AS v FROM m UNION ALL SELECT Stage, Model, 'Cvar_R1p0_E0p9' AS indicator, Cvar_R1p0_E0p9 AS v FROM m)
SELECT Stage, indicator, arg_min(Model, (v, Model COLLATE "binary")) AS best_model, min(v) AS best_value
FROM l WHERE v IS NOT NULL GROUP BY Stage, indicator
