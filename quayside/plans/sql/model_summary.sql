SELECT regexp_replace(regexp_replace(Model, '-[0-9]+$', ''), '^RS\(PTA\)', 'RS') AS Model, count(*) AS rows, avg(TP_R0p5_T0) AS TP_R0p5_T0, avg(TP_R0p5_T5) AS TP_R0p5_T5, avg(TP_R0p5_T10) AS TP_R0p5_T10, avg(TP_R0p5_T15) AS TP_R0p5_T15, avg(TP_R1p0_T0) AS TP_R1p0_T0, avg(TP_R1p0_T5) AS TP_R1p0_T5, avg(TP_R1p0_T10) AS TP_R1p0_T10, avg(TP_R1p0_T15) AS TP_R1p0_T15, avg(TE_R0p5_T0) AS TE_R0p5_T0, avg(TE_R0p5_T5) AS TE_R0p5_T5, avg(TE_R0p5_T10) AS TE_R0p5_T10, avg(TE_R0p5_T15) AS TE_R0p5_T15, avg(TE_R1p0_T0) AS TE_R1p0_T0, avg(TE_R1p0_T5) AS TE_R1p0_T5, avg(TE_R1p0_T10) AS TE_R1p0_T10, avg(TE_R1p0_T15) AS TE_R1p0_T15, avg(WT_R0p5_T0) AS WT_R0p5_T0, avg(WT_R0p5_T5) AS WT_R0p5_T5, avg(WT_R0p5_T10) AS WT_R0p5_T10, avg(WT_R0p5_T15) AS WT_R0p5_T15, avg(WT_R1p0_T0) AS WT_R1p0_T0, avg(WT_R1p0_T5) AS WT_R1p0_T5, avg(WT_R1p0_T10) AS WT_R1p0_T10, avg(WT_R1p0_T15) AS WT_R1p0_T15, avg(Var_R0p5_E0p2) AS Var_R0p5_E0p2, avg(Var_R0p5_E0p5) AS Var_R0p5_E0p5, avg(Var_R0p5_E0p8) AS Var_R0p5_E0p8, avg(Var_R0p5_E0p9) AS Var_R0p5_E0p9, avg(Var_R1p0_E0p2) AS Var_R1p0_E0p2, avg(Var_R1p0_E0p5) AS Var_R1p0_E0p5, avg(Var_R1p0_E0p8) AS Var_R1p0_E0p8, avg(Var_R1p0_E0p9) AS Var_R1p0_E0p9, avg(Cvar_R0p5_E0p2) AS Cvar_R0p5_E0p2, avg(Cvar_R0p5_E0p5) AS Cvar_R0p5_E0p5, avg(Cvar_R0p5_E0p8) AS Cvar_R0p5_E0p8, avg(Cvar_R0p5_E0p9) AS Cvar_R0p5_E0p9, avg(Cvar_R1p0_E0p2) AS Cvar_R1p0_E0p2, avg(Cvar_R1p0_E0p5) AS Cvar_R1p0_E0p5, avg(Cvar_R1p0_E0p8) AS Cvar_R1p0_E0p8, avg(Cvar_R1p0_E0p9) AS Cvar_R1p0_E0p9
FROM experiment_results GROUP BY 1
