SELECT * FROM (
    SELECT 'stage_companies', 'staging', 'view', count(*) FROM {{rows stage_companies}}
    UNION ALL SELECT 'stage_establishments', 'staging', 'view', count(*)
        FROM {{rows stage_establishments}}
    UNION ALL SELECT 'stage_partners', 'staging', 'view', count(*) FROM {{rows stage_partners}}
    UNION ALL SELECT 'stage_tax_regime', 'staging', 'view', count(*) FROM {{rows stage_tax_regime}}
    UNION ALL SELECT 'stage_activities', 'staging', 'table', count(*) FROM {{rows stage_activities}}
    UNION ALL SELECT 'stage_municipalities', 'staging', 'table', count(*)
        FROM {{rows stage_municipalities}}
    UNION ALL SELECT 'company_overview', 'intermediate', 'view', count(*)
        FROM {{rows company_overview}}
    UNION ALL SELECT 'ownership_structure', 'intermediate', 'view', count(*)
        FROM {{rows ownership_structure}}
    UNION ALL SELECT 'company_dimension', 'marts', 'table', count(*) FROM {{rows company_dimension}}
    UNION ALL SELECT 'company_segmentation', 'marts', 'table', count(*)
        FROM {{rows company_segmentation}}
    UNION ALL SELECT 'market_distribution', 'marts', 'table', count(*)
        FROM {{rows market_distribution}}
    UNION ALL SELECT 'market_opportunities', 'marts', 'table', count(*)
        FROM {{rows market_opportunities}}
    UNION ALL SELECT 'kpi_dashboard', 'marts', 'table', count(*) FROM {{rows kpi_dashboard}}
) models (model, layer, materialized, row_count)
