"""Default stop words, category lists and category labels."""

# Basic English function words. Technical terms are deliberately excluded.
STOP_WORDS = tuple("""
    a an and are at be been being but by can could did do does for had has have he her him his
    in is it its may might of on or our she should that the them these they this those to us
    was we were will with would you your
    """.split())

# Allowlist of primary categories for collected papers.
ALLOWED_CATEGORIES = tuple("""
    cs.AI cs.CC cs.CG cs.CL cs.CR cs.CV cs.DB cs.DC cs.DM cs.DS cs.FL cs.GT cs.HC cs.HCI cs.IR
    cs.LG cs.ML cs.NE cs.RO cs.SE cs.SY
    econ.EM econ.TH
    math.CO math.IT math.NA math.OC math.PR math.ST
    physics.comp-ph physics.data-an
    stat.AP stat.CO stat.ME stat.ML stat.TH
    """.split())

# Categories to collect when a request does not specify any.
REQUESTED_CATEGORIES = tuple("""
    cond-mat.soft cond-mat.stat-mech
    cs.AI cs.CL cs.CR cs.CV cs.DB cs.DC cs.DS cs.IR cs.LG cs.ML cs.NE cs.RO cs.SE
    econ.EM econ.GN econ.TH
    math.NA math.OC math.PR math.ST
    physics.comp-ph physics.data-an
    q-bio.BM q-bio.CB q-bio.MN q-bio.QM
    stat.ME stat.ML
    """.split())

# Display labels by category code. Unmapped categories fall back to the code.
CATEGORY_LABELS = {
    "cond-mat.soft": "Soft Condensed Matter",
    "cond-mat.stat-mech": "Statistical Mechanics",
    "cs.AI": "Artificial Intelligence",
    "cs.CC": "Computational Complexity",
    "cs.CG": "Computational Geometry",
    "cs.CL": "Language Processing",
    "cs.CR": "Security",
    "cs.CV": "Computer Vision",
    "cs.DB": "Databases",
    "cs.DC": "Distributed Computing",
    "cs.DM": "Discrete Mathematics",
    "cs.DS": "Data Structures",
    "cs.FL": "Formal Languages",
    "cs.GT": "Game Theory",
    "cs.HC": "Human-Computer Interaction",
    "cs.HCI": "Human-Computer Interaction",
    "cs.IR": "Information Retrieval",
    "cs.LG": "Learning Algorithms",
    "cs.ML": "Machine Learning",
    "cs.NE": "Neural Computing",
    "cs.RO": "Robotics",
    "cs.SE": "Software Engineering",
    "cs.SY": "Control Systems",
    "econ.EM": "Econometrics",
    "econ.GN": "General Economics",
    "econ.TH": "Theoretical Economics",
    "math.CO": "Combinatorics",
    "math.IT": "Information Theory",
    "math.NA": "Numerical Analysis",
    "math.OC": "Optimization",
    "math.PR": "Probability",
    "math.ST": "Statistics Theory",
    "physics.comp-ph": "Computational Physics",
    "physics.data-an": "Data Analysis in Physics",
    "q-bio.BM": "Biomolecules",
    "q-bio.CB": "Cell Behavior",
    "q-bio.MN": "Molecular Networks",
    "q-bio.QM": "Quantitative Methods in Biology",
    "stat.AP": "Applied Statistics",
    "stat.CO": "Computational Statistics",
    "stat.ME": "Statistical Methodology",
    "stat.ML": "Statistical Learning",
    "stat.TH": "Statistics Theory",
}
