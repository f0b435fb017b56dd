WITH a AS (SELECT DUE_LAST_PORT, count(*) AS n, avg(ARRIVAL_DELAY) AS m1, avg(DEPARTED_SERVICE_TIME) AS m2,
                  var_pop(ARRIVAL_DELAY) AS s11, var_pop(DEPARTED_SERVICE_TIME) AS s22, covar_pop(ARRIVAL_DELAY, DEPARTED_SERVICE_TIME) AS s12
           FROM port_calls WHERE DUE_LAST_PORT IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL AND DEPARTED_SERVICE_TIME IS NOT NULL GROUP BY 1),
b AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM a),
c AS (SELECT *, (n >= 3 AND det > 1e-12 * s11 * s22 AND det > 0) AS ok FROM b),
i AS (SELECT *, s22 / det AS ia, -s12 / det AS ib, s11 / det AS ic, 1 / sqrt(det) AS s FROM c WHERE ok),
q AS (SELECT *, sqrt(ia + ic + 2 * s) AS t FROM i)
SELECT c.DUE_LAST_PORT, c.n, (q.ia + q.s) / q.t AS Q11, q.ib / q.t AS Q12, (q.ic + q.s) / q.t AS Q22,
       ((q.ia + q.s) * q.m1 + q.ib * q.m2) / q.t AS q1, (q.ib * q.m1 + (q.ic + q.s) * q.m2) / q.t AS q2
FROM c LEFT JOIN q USING (DUE_LAST_PORT)
