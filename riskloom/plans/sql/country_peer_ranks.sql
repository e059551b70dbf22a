SELECT company_name, country, company_risk_score, count(*) OVER peer_group AS peers,
       rank() OVER (peer_group ORDER BY company_risk_score DESC) AS country_rank,
       (rank() OVER (peer_group ORDER BY company_risk_score) - 1) / count(*) OVER peer_group AS share_below,
       median(company_risk_score) OVER peer_group AS peer_median,
       rank() OVER (ORDER BY company_risk_score DESC) AS overall_rank
FROM company_summaries
WINDOW peer_group AS (PARTITION BY lower(country))
