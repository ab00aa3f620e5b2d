"""medlake: FHIR R4 healthcare records on Spark.

Landed search pages (paged, nested JSON) are flattened into typed bronze tables, versioned into type-2 slowly
changing dimension histories (silver) and published as demographic, encounter, measurement and diagnosis reports
(gold). Every step is a DataFrame transformation; I/O lives at the edges in ``medlake.sources`` and ``medlake.plans``.
"""

__version__ = "0.1.0"
