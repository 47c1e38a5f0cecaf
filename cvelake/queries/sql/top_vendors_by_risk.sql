SELECT row_number() OVER (ORDER BY risk_score DESC, vendor_name, vendor_id)::INTEGER AS risk_rank,
    vendor_id, vendor_name, actual_cve_count, risk_score, avg(risk_score) OVER () AS avg_vendor_risk
FROM vendor_risks
QUALIFY risk_rank <= 20
