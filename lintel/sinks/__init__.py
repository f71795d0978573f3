"""Writers for tables, CSV reports and workbooks. They never delete data or expose partial output."""
