SELECT f.run_id, f.ds, f.yhat, (SELECT sum(l.yhat) FROM node_forecasts l WHERE l.level = 'region/company/model/color'
    AND l.run_id = f.run_id AND l.ds = f.ds AND l.region = 'Northvale' AND l.company = 'Aurelo') AS yhat_reconciled
FROM node_forecasts f WHERE f.level = 'region/company' AND f.unique_id = 'Northvale/Aurelo' ORDER BY f.run_id, f.ds
