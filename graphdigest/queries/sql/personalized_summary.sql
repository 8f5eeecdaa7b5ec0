SELECT * FROM strict_summary UNION ALL SELECT * FROM loose_summary UNION ALL SELECT * FROM association_summary
