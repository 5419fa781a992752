-- Distinct trimmed non-blank diagnosis codes of the abstracts.
SELECT DISTINCT c AS code FROM (
  SELECT regexp_replace(unnest([DXCODE1, DXCODE2, DXCODE3, DXCODE4, DXCODE5, DXCODE6, DXCODE7, DXCODE8, DXCODE9, DXCODE10, DXCODE11, DXCODE12, DXCODE13, DXCODE14, DXCODE15, DXCODE16, DXCODE17, DXCODE18, DXCODE19, DXCODE20, DXCODE21, DXCODE22, DXCODE23, DXCODE24, DXCODE25]), '^\s+|\s+$', '', 'g') AS c FROM dad
) WHERE c IS NOT NULL AND c <> ''
