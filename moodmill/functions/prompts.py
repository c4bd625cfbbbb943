"""Prompt templates for the language model."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Changing the wording, spelling or indentation of these prompts makes new answers incomparable with logged ones.
OVERALL_PROMPT = """
      Klasifikasikan sentiment text berikut menjadi positif, negatif, atau netral dan berikan probabilitas score nya.
      Jika netral maka berikan probabilitas score -0.2 hingga 0.2
      {text}
      """
ENTITY_PROMPT = """
        Klasifikasikan sentiment text berikut terhadap entitas "{entity}" menjadi positif, negatif, atau netral dan berikan probabilitas score nya.
        Jika netral maka berikan probabilitas score -0.2 hingga 0.2
        {text}
        """
EXTRACT_PROMPT = """
        Ektraks sentiment dan score dari text berikut
        {text}
        """
TEMPERATURE = 0.2


def render_prompt(template: str, **columns: str) -> Column:
    """Render `template` like `str.format`, filling each placeholder verbatim from the named column."""
    parts = []
    for literal, placeholder, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if placeholder:
            parts.append(F.coalesce(columns[placeholder], F.lit(str(None))))
    return F.concat(*parts)
