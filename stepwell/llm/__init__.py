"""Text corpus preparation for language-model training: deduplication, filtering and packing."""

from stepwell.llm.decontamination import find_contamination
from stepwell.llm.jaccard_join import jaccard_components
from stepwell.llm.language_id import LanguageIdentifier
from stepwell.llm.packing import assemble_sequences, pack_documents
from stepwell.llm.positional_index import PositionalIndex
from stepwell.llm.pseudonyms import pseudonymise, restore
from stepwell.llm.quality_grades import QualityGrader
from stepwell.llm.quality_rules import QualityRules
from stepwell.llm.substring_dedup import remove_repeated_passages
from stepwell.llm.suffix_dedup import remove_repeated_bytes
from stepwell.llm.toxicity import ToxicityModel

__all__ = [
    "LanguageIdentifier",
    "PositionalIndex",
    "QualityGrader",
    "QualityRules",
    "ToxicityModel",
    "assemble_sequences",
    "find_contamination",
    "jaccard_components",
    "pack_documents",
    "pseudonymise",
    "remove_repeated_bytes",
    "remove_repeated_passages",
    "restore",
]
