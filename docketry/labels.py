"""The label vocabulary for sentencing annotations."""

# Labels that annotators are expected to use.
KNOWN_LABELS = (
    "CONFINEMENT",
    "CONFINEMENT_DURATION",
    "PROBATION",
    "PROBATION_DURATION",
    "MONETARY_PENALTY",
    "MONETARY_PENALTY_AMOUNT",
    "CONDITIONAL",
    "OTHER_PUNISHMENT",
    "SENTENCE",
    "SENTENCE_DATE",
)

# Labels included in a dataset by default.
CORE_LABELS = ("CONFINEMENT", "CONFINEMENT_DURATION", "PROBATION", "PROBATION_DURATION")

# Offset exports have no labels, so all their spans get this one, the legacy name for CONFINEMENT_DURATION.
OFFSET_LABEL = "INCARCERATION"
LEGACY_RENAMES = {"INCARCERATION": "CONFINEMENT_DURATION"}

# Type and duration labels for each sentence type, most severe first.
TYPE_LABELS = {"confinement": "CONFINEMENT", "probation": "PROBATION"}
DURATION_LABELS = {
    "confinement": "CONFINEMENT_DURATION",
    "probation": "PROBATION_DURATION",
}
