SELECT supplier_name, component_name, unit_price FROM components
