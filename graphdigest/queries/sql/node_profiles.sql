SELECT node_id, display_name, props
FROM rule_nodes JOIN node_display_names USING (node_id) JOIN clean_properties USING (node_id)
