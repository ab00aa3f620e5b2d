"""Sources and sinks: landed page tables, the raw zone, FHIR search paging and the layer tables."""
