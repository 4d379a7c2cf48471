-- Orders per agent through a named intermediate result.
WITH per_agent AS (SELECT partner_id, COUNT(*) AS orders FROM sale_order GROUP BY partner_id)
SELECT a.partner_id AS agent_id, p.name AS agent_name, a.orders FROM per_agent a JOIN res_partner p ON p.id = a.partner_id
