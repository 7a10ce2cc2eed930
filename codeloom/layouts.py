"""Column layouts of the code dictionaries and of the list folders.

The dictionary layouts are also the column orders of translated list files.
"""

from __future__ import annotations

# Aurum medical dictionary, in file order.
AURUM_MEDCODE = ["MedCodeId", "Term", "OriginalReadCode", "CleansedReadCode",
                 "SnomedCTConceptId", "SnomedCTDescriptionId", "Release",
                 "EmisCodeCategoryId"]

# GOLD medical dictionary, in file order.
GOLD_MEDCODE = ["medcode", "readcode", "clinicalevents", "immunisationevents",
                "referralevents", "testevents", "readterm", "databasebuild"]

# Aurum product dictionary, in file order.
AURUM_PRODCODE = ["ProdCodeId", "dmdid", "TermfromEMIS", "ProductName",
                  "Formulation", "RouteOfAdministration", "DrugSubstanceName",
                  "SubstanceStrength", "BNFChapter", "Release"]

# GOLD product dictionary, in file order.
GOLD_PRODCODE = ["prodcode", "dmdcode", "therapyevents", "gemscriptcode",
                 "productname", "drugsubstancename", "substancestrength",
                 "formulation", "routeofadministration", "bnfcode",
                 "bnfheader", "databasebuild"]

# Concept table of the vocabulary graph, in file order.
CONCEPT = ["concept_id", "concept_name", "concept_code", "domain_id",
           "vocabulary_id", "concept_class_id", "valid_start_date",
           "valid_end_date", "invalid_reason"]

# The column that holds the code in each top folder of a list tree.
CODE_COLUMN_BY_TOP = {
    "read": "readcode",
    "read_concepts": "concept_code",
    "snomed": "concept_code",
    "aurum": "MedCodeId",
    "products": "prodcode",
    "dmd": "dmdcode",
    "icd": "ICD10 CODE",
    "opcs": "code",
}
