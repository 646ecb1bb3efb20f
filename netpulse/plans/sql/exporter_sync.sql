WITH
-- include: _flows
SELECT * FROM exporter_map
