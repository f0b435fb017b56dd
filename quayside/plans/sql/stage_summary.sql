WITH s AS (SELECT regexp_replace(regexp_replace(Model, '-[0-9]+$', ''), '^RS\(PTA\)', 'RS') AS Model, Stage, avg(TP_R0p5_T0) AS TP_R0p5_T0, avg(TP_R0p5_T5) AS TP_R0p5_T5, avg(TP_R0p5_T10) AS TP_R0p5_T10, avg(TP_R0p5_T15) AS TP_R0p5_T15, avg(TP_R1p0_T0) AS TP_R1p0_T0, avg(TP_R1p0_T5) AS TP_R1p0_T5, avg(TP_R1p0_T10) AS TP_R1p0_T10, avg(TP_R1p0_T15) AS TP_R1p0_T15, avg(TE_R0p5_T0) AS TE_R0p5_T0, avg(TE_R0p5_T5) AS TE_R0p5_T5, avg(TE_R0p5_T10) AS TE_R0p5_T10, avg(TE_R0p5_T15) AS TE_R0p5_T15, avg(TE_R1p0_T0) AS TE_R1p0_T0, avg(TE_R1p0_T5) AS TE_R1p0_T5, avg(TE_R1p0_T10) AS TE_R1p0_T10, avg(TE_R1p0_T15) AS TE_R1p0_T15, avg(WT_R0p5_T0) AS WT_R0p5_T0, avg(WT_R0p5_T5) AS WT_R0p5_T5, avg(WT_R0p5_T10) AS WT_R0p5_T10, avg(WT_R0p5_T15) AS WT_R0p5_T15, avg(WT_R1p0_T0) AS WT_R1p0_T0, avg(WT_R1p0_T5) AS WT_R1p0_T5, avg(WT_R1p0_T10) AS WT_R1p0_T10, avg(WT_R1p0_T15) AS WT_R1p0_T15, avg(Var_R0p5_E0p2) AS Var_R0p5_E0p2, avg(Var_R0p5_E0p5) AS Var_R0p5_E0p5, avg(Var_R0p5_E0p8) AS Var_R0p5_E0p8, avg(Var_R0p5_E0p9) AS Var_R0p5_E0p9, avg(Var_R1p0_E0p2) AS Var_R1p0_E0p2, avg(Var_R1p0_E0p5) AS Var_R1p0_E0p5, avg(Var_R1p0_E0p8) AS Var_R1p0_E0p8, avg(Var_R1p0_E0p9) AS Var_R1p0_E0p9, avg(Cvar_R0p5_E0p2) AS Cvar_R0p5_E0p2, avg(Cvar_R0p5_E0p5) AS Cvar_R0p5_E0p5, avg(Cvar_R0p5_E0p8) AS Cvar_R0p5_E0p8, avg(Cvar_R0p5_E0p9) AS Cvar_R0p5_E0p9, avg(Cvar_R1p0_E0p2) AS Cvar_R1p0_E0p2, avg(Cvar_R1p0_E0p5) AS Cvar_R1p0_E0p5, avg(Cvar_R1p0_E0p8) AS Cvar_R1p0_E0p8, avg(Cvar_R1p0_E0p9) AS Cvar_R1p0_E0p9 FROM experiment_results WHERE Stage IN (1) GROUP BY 1, 2),
m AS (SELECT Model, avg(TP_R0p5_T0) AS TP_R0p5_T0, avg(TP_R0p5_T5) AS TP_R0p5_T5, avg(TP_R0p5_T10) AS TP_R0p5_T10, avg(TP_R0p5_T15) AS TP_R0p5_T15, avg(TP_R1p0_T0) AS TP_R1p0_T0, avg(TP_R1p0_T5) AS TP_R1p0_T5, avg(TP_R1p0_T10) AS TP_R1p0_T10, avg(TP_R1p0_T15) AS TP_R1p0_T15, avg(TE_R0p5_T0) AS TE_R0p5_T0, avg(TE_R0p5_T5) AS TE_R0p5_T5, avg(TE_R0p5_T10) AS TE_R0p5_T10, avg(TE_R0p5_T15) AS TE_R0p5_T15, avg(TE_R1p0_T0) AS TE_R1p0_T0, avg(TE_R1p0_T5) AS TE_R1p0_T5, avg(TE_R1p0_T10) AS TE_R1p0_T10, avg(TE_R1p0_T15) AS TE_R1p0_T15, avg(WT_R0p5_T0) AS WT_R0p5_T0, avg(WT_R0p5_T5) AS WT_R0p5_T5, avg(WT_R0p5_T10) AS WT_R0p5_T10, avg(WT_R0p5_T15) AS WT_R0p5_T15, avg(WT_R1p0_T0) AS WT_R1p0_T0, avg(WT_R1p0_T5) AS WT_R1p0_T5, avg(WT_R1p0_T10) AS WT_R1p0_T10, avg(WT_R1p0_T15) AS WT_R1p0_T15, avg(Var_R0p5_E0p2) AS Var_R0p5_E0p2, avg(Var_R0p5_E0p5) AS Var_R0p5_E0p5, avg(Var_R0p5_E0p8) AS Var_R0p5_E0p8, avg(Var_R0p5_E0p9) AS Var_R0p5_E0p9, avg(Var_R1p0_E0p2) AS Var_R1p0_E0p2, avg(Var_R1p0_E0p5) AS Var_R1p0_E0p5, avg(Var_R1p0_E0p8) AS Var_R1p0_E0p8, avg(Var_R1p0_E0p9) AS Var_R1p0_E0p9, avg(Cvar_R0p5_E0p2) AS Cvar_R0p5_E0p2, avg(Cvar_R0p5_E0p5) AS Cvar_R0p5_E0p5, avg(Cvar_R0p5_E0p8) AS Cvar_R0p5_E0p8, avg(Cvar_R0p5_E0p9) AS Cvar_R0p5_E0p9, avg(Cvar_R1p0_E0p2) AS Cvar_R1p0_E0p2, avg(Cvar_R1p0_E0p5) AS Cvar_R1p0_E0p5, avg(Cvar_R1p0_E0p8) AS Cvar_R1p0_E0p8, avg(Cvar_R1p0_E0p9) AS Cvar_R1p0_E0p9 FROM s GROUP BY 1),
b AS (SELECT * FROM m WHERE Model = 'DM(ETA)')
SELECT m.Model, CASE WHEN b.TP_R0p5_T0 IS NULL OR b.TP_R0p5_T0 = 0 THEN NULL ELSE m.TP_R0p5_T0 / b.TP_R0p5_T0 END AS TP_R0p5_T0, CASE WHEN b.TP_R0p5_T5 IS NULL OR b.TP_R0p5_T5 = 0 THEN NULL ELSE m.TP_R0p5_T5 / b.TP_R0p5_T5 END AS TP_R0p5_T5, CASE WHEN b.TP_R0p5_T10 IS NULL OR b.TP_R0p5_T10 = 0 THEN NULL ELSE m.TP_R0p5_T10 / b.TP_R0p5_T10 END AS TP_R0p5_T10, CASE WHEN b.TP_R0p5_T15 IS NULL OR b.TP_R0p5_T15 = 0 THEN NULL ELSE m.TP_R0p5_T15 / b.TP_R0p5_T15 END AS TP_R0p5_T15, CASE WHEN b.TP_R1p0_T0 IS NULL OR b.TP_R1p0_T0 = 0 THEN NULL ELSE m.TP_R1p0_T0 / b.TP_R1p0_T0 END AS TP_R1p0_T0, CASE WHEN b.TP_R1p0_T5 IS NULL OR b.TP_R1p0_T5 = 0 THEN NULL ELSE m.TP_R1p0_T5 / b.TP_R1p0_T5 END AS TP_R1p0_T5, CASE WHEN b.TP_R1p0_T10 IS NULL OR b.TP_R1p0_T10 = 0 THEN NULL ELSE m.TP_R1p0_T10 / b.TP_R1p0_T10 END AS TP_R1p0_T10, CASE WHEN b.TP_R1p0_T15 IS NULL OR b.TP_R1p0_T15 = 0 THEN NULL ELSE m.TP_R1p0_T15 / b.TP_R1p0_T15 END AS TP_R1p0_T15, CASE WHEN b.TE_R0p5_T0 IS NULL OR b.TE_R0p5_T0 = 0 THEN NULL ELSE m.TE_R0p5_T0 / b.TE_R0p5_T0 END AS TE_R0p5_T0, CASE WHEN b.TE_R0p5_T5 IS NULL OR b.TE_R0p5_T5 = 0 THEN NULL ELSE m.TE_R0p5_T5 / b.TE_R0p5_T5 END AS TE_R0p5_T5, CASE WHEN b.TE_R0p5_T10 IS NULL OR b.TE_R0p5_T10 = 0 THEN NULL ELSE m.TE_R0p5_T10 / b.TE_R0p5_T10 END AS TE_R0p5_T10, CASE WHEN b.TE_R0p5_T15 IS NULL OR b.TE_R0p5_T15 = 0 THEN NULL ELSE m.TE_R0p5_T15 / b.TE_R0p5_T15 END AS TE_R0p5_T15, CASE WHEN b.TE_R1p0_T0 IS NULL OR b.TE_R1p0_T0 = 0 THEN NULL ELSE m.TE_R1p0_T0 / b.TE_R1p0_T0 END AS TE_R1p0_T0, CASE WHEN b.TE_R1p0_T5 IS NULL OR b.TE_R1p0_T5 = 0 THEN NULL ELSE m.TE_R1p0_T5 / b.TE_R1p0_T5 END AS TE_R1p0_T5, CASE WHEN b.TE_R1p0_T10 IS NULL OR b.TE_R1p0_T10 = 0 THEN NULL ELSE m.TE_R1p0_T10 / b.TE_R1p0_T10 END AS TE_R1p0_T10, CASE WHEN b.TE_R1p0_T15 IS NULL OR b.TE_R1p0_T15 = 0 THEN NULL ELSE m.TE_R1p0_T15 / b.TE_R1p0_T15 END AS TE_R1p0_T15, CASE WHEN b.WT_R0p5_T0 IS NULL OR b.WT_R0p5_T0 = 0 THEN NULL ELSE m.WT_R0p5_T0 / b.WT_R0p5_T0 END AS WT_R0p5_T0, CASE WHEN b.WT_R0p5_T5 IS NULL OR b.WT_R0p5_T5 = 0 THEN NULL ELSE m.WT_R0p5_T5 / b.WT_R0p5_T5 END AS WT_R0p5_T5, CASE WHEN b.WT_R0p5_T10 IS NULL OR b.WT_R0p5_T10 = 0 THEN NULL ELSE m.WT_R0p5_T10 / b.WT_R0p5_T10 END AS WT_R0p5_T10, CASE WHEN b.WT_R0p5_T15 IS NULL OR b.WT_R0p5_T15 = 0 THEN NULL ELSE m.WT_R0p5_T15 / b.WT_R0p5_T15 END AS WT_R0p5_T15, CASE WHEN b.WT_R1p0_T0 IS NULL OR b.WT_R1p0_T0 = 0 THEN NULL ELSE m.WT_R1p0_T0 / b.WT_R1p0_T0 END AS WT_R1p0_T0, CASE WHEN b.WT_R1p0_T5 IS NULL OR b.WT_R1p0_T5 = 0 THEN NULL ELSE m.WT_R1p0_T5 / b.WT_R1p0_T5 END AS WT_R1p0_T5, CASE WHEN b.WT_R1p0_T10 IS NULL OR b.WT_R1p0_T10 = 0 THEN NULL ELSE m.WT_R1p0_T10 / b.WT_R1p0_T10 END AS WT_R1p0_T10, CASE WHEN b.WT_R1p0_T15 IS NULL OR b.WT_R1p0_T15 = 0 THEN NULL ELSE m.WT_R1p0_T15 / b.WT_R1p0_T15 END AS WT_R1p0_T15, CASE WHEN b.Var_R0p5_E0p2 IS NULL OR b.Var_R0p5_E0p2 = 0 THEN NULL ELSE m.Var_R0p5_E0p2 / b.Var_R0p5_E0p2 END AS Var_R0p5_E0p2, CASE WHEN b.Var_R0p5_E0p5 IS NULL OR b.Var_R0p5_E0p5 = 0 THEN NULL ELSE m.Var_R0p5_E0p5 / b.Var_R0p5_E0p5 END AS Var_R0p5_E0p5, CASE WHEN b.Var_R0p5_E0p8 IS NULL OR b.Var_R0p5_E0p8 = 0 THEN NULL ELSE m.Var_R0p5_E0p8 / b.Var_R0p5_E0p8 END AS Var_R0p5_E0p8, CASE WHEN b.Var_R0p5_E0p9 IS NULL OR b.Var_R0p5_E0p9 = 0 THEN NULL ELSE m.Var_R0p5_E0p9 / b.Var_R0p5_E0p9 END AS Var_R0p5_E0p9, CASE WHEN b.Var_R1p0_E0p2 IS NULL OR b.Var_R1p0_E0p2 = 0 THEN NULL ELSE m.Var_R1p0_E0p2 / b.Var_R1p0_E0p2 END AS Var_R1p0_E0p2, CASE WHEN b.Var_R1p0_E0p5 IS NULL OR b.Var_R1p0_E0p5 = 0 THEN NULL ELSE m.Var_R1p0_E0p5 / b.Var_R1p0_E0p5 END AS Var_R1p0_E0p5, CASE WHEN b.Var_R1p0_E0p8 IS NULL OR b.Var_R1p0_E0p8 = 0 THEN NULL ELSE m.Var_R1p0_E0p8 / b.Var_R1p0_E0p8 END AS Var_R1p0_E0p8, CASE WHEN b.Var_R1p0_E0p9 IS NULL OR b.Var_R1p0_E0p9 = 0 THEN NULL ELSE m.Var_R1p0_E0p9 / b.Var_R1p0_E0p9 END AS Var_R1p0_E0p9, CASE WHEN b.Cvar_R0p5_E0p2 IS NULL OR b.Cvar_R0p5_E0p2 = 0 THEN NULL ELSE m.Cvar_R0p5_E0p2 / b.Cvar_R0p5_E0p2 END AS Cvar_R0p5_E0p2, CASE WHEN b.Cvar_R0p5_E0p5 IS NULL OR b.Cvar_R0p5_E0p5 = 0 THEN NULL ELSE m.Cvar_R0p5_E0p5 / b.Cvar_R0p5_E0p5 END AS Cvar_R0p5_E0p5, CASE WHEN b.Cvar_R0p5_E0p8 IS NULL OR b.Cvar_R0p5_E0p8 = 0 THEN NULL ELSE m.Cvar_R0p5_E0p8 / b.Cvar_R0p5_E0p8 END AS Cvar_R0p5_E0p8, CASE WHEN b.Cvar_R0p5_E0p9 IS NULL OR b.Cvar_R0p5_E0p9 = 0 THEN NULL ELSE m.Cvar_R0p5_E0p9 / b.Cvar_R0p5_E0p9 END AS Cvar_R0p5_E0p9, CASE WHEN b.Cvar_R1p0_E0p2 IS NULL OR b.Cvar_R1p0_E0p2 = 0 THEN NULL ELSE m.Cvar_R1p0_E0p2 / b.Cvar_R1p0_E0p2 END AS Cvar_R1p0_E0p2, CASE WHEN b.Cvar_R1p0_E0p5 IS NULL OR b.Cvar_R1p0_E0p5 = 0 THEN NULL ELSE m.Cvar_R1p0_E0p5 / b.Cvar_R1p0_E0p5 END AS Cvar_R1p0_E0p5, CASE WHEN b.Cvar_R1p0_E0p8 IS NULL OR b.Cvar_R1p0_E0p8 = 0 THEN NULL ELSE m.Cvar_R1p0_E0p8 / b.Cvar_R1p0_E0p8 END AS Cvar_R1p0_E0p8, CASE WHEN b.Cvar_R1p0_E0p9 IS NULL OR b.Cvar_R1p0_E0p9 = 0 THEN NULL ELSE m.Cvar_R1p0_E0p9 / b.Cvar_R1p0_E0p9 END AS Cvar_R1p0_E0p9
FROM m LEFT JOIN b ON true
